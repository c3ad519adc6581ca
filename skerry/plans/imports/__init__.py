"""Jobs that ingest downloaded files and saved outputs. Most write to the data directory that the other jobs read."""

from skerry.plans.imports.air import import_air_archive, sync_air_checkpoints
from skerry.plans.imports.cubes import import_cubes, import_population_checkpoints
from skerry.plans.imports.frames import import_unit_frames
from skerry.plans.imports.power_history import merge_power_history
from skerry.plans.imports.responses import import_responses
from skerry.plans.imports.stations import import_stations
from skerry.plans.imports.traffic import sync_traffic_files
from skerry.plans.imports.unit_months import backfill_unit_months

__all__ = [
    "backfill_unit_months",
    "import_air_archive",
    "import_cubes",
    "import_population_checkpoints",
    "import_responses",
    "import_stations",
    "import_unit_frames",
    "merge_power_history",
    "sync_air_checkpoints",
    "sync_traffic_files",
]
