"""Full-overwrite sinks: Parquet for downstream jobs, CSV for export, and human-readable reports.

Row counts are collected during the write, so no output has to be read back to count it.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Standard CSV quoting, with UTC timestamps at microsecond precision.
CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "timeZone": "UTC"}
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RECORDS_PER_FILE = 500_000

_row_counts: ContextVar[dict[str, int] | None] = ContextVar("row_counts", default=None)


@contextmanager
def row_counts() -> Iterator[dict[str, int]]:
    """Yield a dict that collects the row count of each table and report written in this context, keyed by name."""
    counts: dict[str, int] = {}
    token = _row_counts.set(counts)
    try:
        yield counts
    finally:
        _row_counts.reset(token)


@contextmanager
def _observe_row_count(rows: DataFrame, name: str, path: str) -> Iterator[DataFrame]:
    """Yield ``rows`` for a single write, observing the row count if INFO logging or ``row_counts`` is active."""
    counts = _row_counts.get()
    if counts is None and not log.isEnabledFor(logging.INFO):
        yield rows
        return
    observation = Observation()
    yield rows.observe(observation, count("*").alias("rows"))
    log.info("%d rows in %s", observation.get["rows"], path)
    if counts is not None:
        counts[name] = observation.get["rows"]


def save_table(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite ``<name>.parquet`` and return a DataFrame that reads it back."""
    path = f"{out_dir}/{name}.parquet"
    with _observe_row_count(rows, name, path) as observed_df:
        observed_df.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode CSV writer that preserves whitespace and distinguishes null from the empty string."""
    return (
        rows.write.format("csv")
        .mode("overwrite")
        .options(**CSV_DIALECT, timestampFormat=CSV_TIMESTAMP_FORMAT)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    )


def write_csv_export(rows: DataFrame, path: str) -> None:
    """Overwrite a directory of CSV files, capping their size because multiline CSV is not splittable on read."""
    csv_writer(rows).save(path, maxRecordsPerFile=RECORDS_PER_FILE)


def load_csv(
    spark: SparkSession, out_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by ``save_csv``, restoring its original types and values."""
    # Empty fields are read as null regardless. A non-empty nullValue stops quoted empty strings from becoming null too.
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, nullValue="\0"
    )
    return reader.csv(f"{out_dir}/{name}.csv")


def save_csv(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite ``<name>.csv``, a directory of files with headers, and return a DataFrame that reads it back."""
    path = f"{out_dir}/{name}.csv"
    with _observe_row_count(rows, name, path) as observed_df:
        write_csv_export(observed_df, path)
    return load_csv(rows.sparkSession, out_dir, name, rows.schema)


def publish_table(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite a Parquet table and its CSV export, computing ``rows`` only once, and return the Parquet table."""
    table = save_table(rows, out_dir, name)
    write_csv_export(table, f"{out_dir}/{name}.csv")
    return table


def report(rows: DataFrame, out_dir: str, name: str) -> None:
    """Write a report to ``reports/<name>.csv`` and log its row count."""
    save_csv(rows, out_dir, f"reports/{name}")
