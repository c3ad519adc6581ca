"""Resumable loads of landed responses into the hourly traffic tables.

A ledger tracks the loaded requests and is committed atomically with their rows. Each run parses only new responses to
requests that are not yet loaded, so it can be rerun or interrupted at any point without losing or duplicating rows. A
request whose response contained no hours, such as an error response, can still be loaded from a later response.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_distinct, lit, when

from skerry.operators.manifest import window_count
from skerry.plans.traffic.requests import (
    AS_OF,
    WINDOW_HOURS,
    filter_from_index,
    filter_planned_responses,
    parse_station_spans,
)
from skerry.session import resolve_output_dir
from skerry.sources import traffic
from skerry.sources.incremental import AppendTables
from skerry.sources.responses import open_responses
from skerry.sources.tables import read_payloads, read_table
from skerry.sources.traffic import REQUEST

LEDGER = "requests"
# Each row records either a response and its summary statistics, or a source table and its line_no high-water mark.
LEDGER_SCHEMA = f"""
    id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, payload_id BIGINT,
    hours INT, volume {traffic.VOLUME_SUM_TYPE}, last_time TIMESTAMP, length_rows INT, source STRING, line_no BIGINT
"""


@dataclass(frozen=True)
class HourlyTable:
    """Spec for a table loaded from traffic responses: the hourly field to parse, row extractor and ledger columns."""

    name: str
    schema: str
    part: str
    rows: Callable[[DataFrame], DataFrame]
    summary: Callable[[], dict[str, Column]]


TOTALS = HourlyTable(
    "aggvol",
    traffic.TOTALS_SCHEMA,
    traffic.TOTAL_FIELD_SCHEMA,
    traffic.total_rows,
    traffic.total_summary,
)
BY_LENGTH = HourlyTable(
    "lengthvol",
    traffic.BY_LENGTH_SCHEMA,
    traffic.BY_LENGTH_FIELD_SCHEMA,
    traffic.length_rows,
    traffic.length_summary,
)


def _find_loaded_requests(store: AppendTables, payloads: DataFrame) -> DataFrame | None:
    """Return the loaded requests that may match the payloads, or None if nothing has been loaded.

    If a response had no hours, ``up_to`` holds its payload ID so that later responses are still processed.
    """
    if not store.loads():
        return None
    return store.ledger_for(payloads).select(
        *REQUEST, when(col("hours") == 0, col("payload_id")).alias("up_to")
    )


def open_store(
    spark: SparkSession, tables: Sequence[HourlyTable], out_dir: str, name: str
) -> AppendTables:
    """Open the hourly tables and their ledger under ``out_dir/name``."""
    schemas = {LEDGER: LEDGER_SCHEMA, **{table.name: table.schema for table in tables}}
    return AppendTables(spark, f"{out_dir}/{name}", LEDGER, schemas)


def load_responses(
    payloads: DataFrame, tables: Sequence[HourlyTable], out_dir: str, name: str
) -> AppendTables:
    """Append responses for requests not yet loaded to the tables in ``out_dir/name``, and report failed responses."""
    store = open_store(payloads.sparkSession, tables, out_dir, name)

    def parse(new_payloads: DataFrame) -> DataFrame:
        return traffic.parse_traffic(new_payloads, *[table.part for table in tables])

    with open_responses(
        payloads, _find_loaded_requests(store, payloads), parse, REQUEST, out_dir, name
    ) as responses:
        summaries = {
            column: value
            for table in tables
            for column, value in table.summary().items()
        }
        ledger_df = responses.withColumns(summaries).withColumn(
            "hours", coalesce(array_size("hours"), lit(0))
        )
        store.append(
            {
                LEDGER: ledger_df,
                **{table.name: table.rows(responses) for table in tables},
            }
        )
    return store


def _load_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: HourlyTable,
    name: str,
    export_csv: bool,
) -> DataFrame:
    out_dir = resolve_output_dir(spark, out_dir)
    store = load_responses(
        read_payloads(spark, data_dir, "traffic"), [table], out_dir, name
    )
    if export_csv:
        store.export_csv(table.name, f"{out_dir}/{name}.csv")
    return store.read(table.name)


def traffic_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    export_csv: bool = True,
) -> DataFrame:
    """Load landed responses into the hourly volume and coverage table, optionally appending to its CSV export."""
    return _load_table(
        spark, data_dir, out_dir, TOTALS, "traffic_hourly_totals", export_csv
    )


def traffic_hourly_by_length(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    export_csv: bool = True,
) -> DataFrame:
    """Load landed responses into the hourly volume by vehicle length table, optionally appending to its CSV export."""
    return _load_table(
        spark, data_dir, out_dir, BY_LENGTH, "traffic_hourly_by_length", export_csv
    )


def traffic_full_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start_index: int = 0,
    as_of: datetime = AS_OF,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Load the responses for all planned windows into both hourly tables and return a per-station summary.

    The summary is computed from the ledger, which is committed atomically with the rows, so reruns scan neither table.
    """
    spans = parse_station_spans(read_table(spark, data_dir, "stations"), as_of)
    spans = filter_from_index(spans, start_index) if start_index else spans
    payloads = filter_planned_responses(
        read_payloads(spark, data_dir, "traffic"), spans, window_hours
    )
    store = load_responses(
        payloads,
        [TOTALS, BY_LENGTH],
        resolve_output_dir(spark, out_dir),
        "traffic_full_load",
    )

    station_stats = store.read(LEDGER).groupBy("id")
    station_stats = station_stats.agg(
        count_distinct("window_start", "window_end").alias("answered"),
        F.sum("hours").alias("total_rows"),
        F.sum("length_rows").alias("length_rows"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.max("last_time").alias("last_time"),
    )
    return (
        spans.select(
            "id", window_count(col("start"), col("end"), window_hours).alias("planned")
        )
        .filter(col("planned") > 0)
        .join(station_stats, "id", "left")
        .fillna(0, ["answered", "total_rows", "length_rows"])
        .select(
            "id",
            "planned",
            "answered",
            "total_rows",
            "length_rows",
            "volume",
            "last_time",
        )
    )
