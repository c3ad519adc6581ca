"""Job registries keyed by name: ``JOBS`` read landed tables, and ``IMPORT_JOBS`` ingest downloaded files."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skerry import streaming
from skerry.plans import air, imports, linked, power, statistics, traffic

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (power, traffic, air, statistics, linked, streaming)
    for name in package.__all__
}
IMPORT_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(imports, name) for name in imports.__all__
}
