"""Deduplicate and upsert station-hours from an append-only table that contains duplicates from reruns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, when
from pyspark.sql.types import StructType

from skerry.functions.aggregates import has_conflicting_values
from skerry.functions.instants import utc_month
from skerry.operators.execution import estimate_num_partitions
from skerry.operators.versions import (
    get_latest_per_timestamp,
    get_latest_rows,
    get_latest_values,
)
from skerry.session import resolve_output_dir
from skerry.sources.incremental import SERIES_BUCKETS, PartitionedTable
from skerry.sources.responses import merge_new_responses
from skerry.sources.sinks import save_table
from skerry.sources.tables import read_payloads, read_table
from skerry.sources.traffic import (
    REQUEST,
    TOTAL_FIELD_SCHEMA,
    TOTALS_SCHEMA,
    parse_traffic,
    total_rows,
)

STATION_HOUR_KEY = ["id", "time"]
MEASURES = ["volume", "coverage"]


def get_latest_records(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the most recently appended row for each station and time, even if its measures are null.

    Rows are repartitioned first: most keys are unique, so map-side aggregation would hold a whole split in memory.
    """
    valid_df = df.filter(col("time").isNotNull()).repartition(
        estimate_num_partitions(df), *STATION_HOUR_KEY
    )
    return get_latest_values(
        valid_df, STATION_HOUR_KEY, "line_no", MEASURES, *extra_aggs
    )


def get_latest_measures(df: DataFrame) -> DataFrame:
    """Return the same measures as ``get_latest_records`` with a smaller shuffle, for jobs that regroup the result."""
    return get_latest_per_timestamp(df, ["id"], "time", "line_no", MEASURES)


def read_deduplicated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored hourly totals, deduplicated by station and hour."""
    return get_latest_measures(read_table(spark, data_dir, "traffic_hours"))


def is_complete_hour() -> Column:
    """Return a predicate for hours with a non-null volume and full coverage."""
    return col("volume").isNotNull() & col("coverage").eqNullSafe(1.0)


def read_complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``id``, ``time`` and ``volume`` for the deduplicated hours that are complete."""
    return (
        read_deduplicated_hours(spark, data_dir)
        .filter(is_complete_hour())
        .drop("coverage")
    )


class MeasureUpsertTable:
    """A table keyed by its non-measure columns and upserted from appended lines and API responses.

    Each row tracks the highest ``line_no`` and ``payload_id`` seen, and responses take precedence over lines, so merges
    are idempotent and order-independent. Only the affected month partitions and station buckets are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, buckets: int):
        self._key = [
            name for name in StructType.fromDDL(schema).names if name not in MEASURES
        ]
        versioned_schema = f"{schema}, line_no BIGINT, payload_id BIGINT"
        self._table = PartitionedTable(
            spark, path, versioned_schema, utc_month("time"), "id", buckets
        )

    def _merge(self, updates: DataFrame) -> None:
        version_cols = ["line_no", "payload_id"]
        no_response = F.max("payload_id").isNull()
        measures = [
            when(no_response, max_by(m, "line_no")).otherwise(max_by(m, "payload_id"))
            for m in MEASURES
        ]
        aggregations = zip(
            [*MEASURES, *version_cols],
            [*measures, *map(F.max, version_cols)],
            strict=True,
        )
        self._table.merge_by_key(
            updates, self._key, *(agg.alias(name) for name, agg in aggregations)
        )

    def add_lines(self, lines: DataFrame) -> None:
        """Upsert the lines above the table's ``line_no`` high-water mark."""
        max_line_no = self._table.read().agg(F.max("line_no")).first()[0]
        self._merge(
            lines if max_line_no is None else lines.filter(col("line_no") > max_line_no)
        )

    def add_answers(self, rows: DataFrame, *position_cols: str) -> None:
        """Upsert response rows. If a key occurs more than once in a response, its last row is kept."""
        self._merge(get_latest_rows(rows, self._key, "payload_id", *position_cols))

    def read(self) -> DataFrame:
        """Read the table with an ``origin`` column of ``stored``, ``inserted`` or ``replaced``."""
        origin = (
            when(isnull("payload_id"), "stored")
            .when(isnull("line_no"), "inserted")
            .otherwise("replaced")
        )
        return self._table.read().select(*self._key, *MEASURES, origin.alias("origin"))


def traffic_hours_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated hourly table, flag conflicting duplicates, and quarantine rows with a null time."""
    out_dir = resolve_output_dir(spark, out_dir)
    raw_hours = read_table(spark, data_dir, "traffic_hours")
    save_table(
        raw_hours.filter(col("time").isNull()), out_dir, "quarantine/untimed_hours"
    )
    has_conflict = has_conflicting_values("volume") | has_conflicting_values("coverage")
    deduplicated = get_latest_records(
        raw_hours, count("*").alias("copies"), has_conflict.alias("conflicting")
    )
    return save_table(deduplicated.drop("line_no"), out_dir, "traffic_hours_dedup")


def traffic_hours_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = SERIES_BUCKETS,
) -> DataFrame:
    """Upsert the appended hours and landed responses into one table. Reruns parse only new data.

    Incoming rows with a null time are quarantined.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    has_time = col("time").isNotNull()
    table = MeasureUpsertTable(
        spark, f"{out_dir}/traffic_hours_merged", TOTALS_SCHEMA, buckets
    )
    table.add_lines(read_table(spark, data_dir, "traffic_hours").filter(has_time))

    def upsert(responses: DataFrame) -> DataFrame:
        table.add_answers(total_rows(responses).filter(has_time), "position")
        return total_rows(responses).filter(~has_time)

    payloads = read_payloads(spark, data_dir, "traffic")
    schema = f"payload_id BIGINT, position INT, {TOTALS_SCHEMA}"
    rejected = merge_new_responses(
        payloads,
        lambda df: parse_traffic(df, TOTAL_FIELD_SCHEMA),
        upsert,
        REQUEST,
        out_dir,
        "traffic_hours_upsert",
        schema,
    )
    save_table(rejected, out_dir, "quarantine/untimed_incoming_hours")
    return table.read()
