"""Air-quality jobs."""

from skerry.plans.air.loads import (
    air_failures,
    air_field_drift,
    air_measurements,
    air_payload_readings,
    air_year_refresh,
    compact_checkpoints,
)
from skerry.plans.air.quality import air_data_capture, air_stuck_runs
from skerry.plans.air.readings import (
    air_components_wide,
    air_daily_means,
    air_limit_exceedances,
    air_ozone_eight_hour_max,
    air_percentiles_approx,
)
from skerry.plans.air.stations import air_pending_years, air_stations

__all__ = [
    "air_components_wide",
    "air_daily_means",
    "air_data_capture",
    "air_failures",
    "air_field_drift",
    "air_limit_exceedances",
    "air_measurements",
    "air_ozone_eight_hour_max",
    "air_payload_readings",
    "air_pending_years",
    "air_percentiles_approx",
    "air_stations",
    "air_stuck_runs",
    "air_year_refresh",
    "compact_checkpoints",
]
