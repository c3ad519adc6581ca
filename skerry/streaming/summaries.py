"""Streaming queries that maintain aggregate tables of traffic data.

Correcting an aggregate requires knowing its inputs. Spark's state store keeps that state for every output row, with no
watermark, so each micro-batch reads and writes only the rows it affects, regardless of their age.
"""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    size,
    trunc,
    when,
    zeroifnull,
)

from skerry.functions.instants import to_epoch_hour, utc_date, utc_month
from skerry.session import resolve_output_dir
from skerry.sources.incremental import SERIES_BUCKETS, PartitionedTable
from skerry.sources.traffic import REQUEST, parse_traffic
from skerry.streaming.ingest import DEDUP_SALT_BUCKETS, deduplicate_stream
from skerry.streaming.runner import AVAILABLE_NOW, TriggerConfig, read_table_stream
from skerry.streaming.updates import COMPACTION_THRESHOLD_PERCENT, MergeOnReadTable

HOURS_PER_DAY = 24
DAYS_SCHEMA = "id BIGINT, day DATE, hours BIGINT, measured_hours BIGINT, volume BIGINT, peak_volume BIGINT"
REQUEST_STATE_SCHEMA = """
    id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, attempts BIGINT, failures BIGINT, best_payload_id BIGINT,
    state STRING, first_fetched TIMESTAMP, last_fetched TIMESTAMP
"""


def aggregate_daily_totals(hourly_df: DataFrame) -> DataFrame:
    """Compute hour counts, total volume and peak volume per station and UTC day from the latest row of each hour.

    This is a single aggregation, as streaming requires: each day has one slot per hour, and a revision overwrites the
    volume in its slot. Timestamps are truncated to the hour, and rows with a null timestamp are dropped.
    """
    slot = pmod(to_epoch_hour("time"), lit(HOURS_PER_DAY)).cast("int")
    hourly_versions = {
        f"hour_{n}": when(col("slot") == n, col("line_no"))
        for n in range(HOURS_PER_DAY)
    }
    latest_volumes = (
        max_by("volume", version).alias(name)
        for name, version in hourly_versions.items()
    )
    daily_df = (
        hourly_df.filter(col("time").isNotNull())
        .withColumn("slot", slot)
        .groupBy("id", utc_date("time").alias("day"))
        .agg(bit_or(expr("shiftleft(1, slot)")).alias("present"), *latest_volumes)
    )
    non_null_volumes = array_compact(array(*hourly_versions))
    peak_volume = greatest(*hourly_versions)
    return daily_df.select(
        "id",
        "day",
        bit_count("present").cast("bigint").alias("hours"),
        size(non_null_volumes).cast("bigint").alias("measured_hours"),
        when(
            peak_volume.isNotNull(), reduce(add, map(zeroifnull, hourly_versions))
        ).alias("volume"),
        peak_volume.alias("peak_volume"),
    )


def aggregate_request_states(attempts_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated attempts into one state per request. A null ``hours`` count marks a failed attempt."""
    successful_payload_id = when(col("hours").isNotNull(), col("payload_id"))
    latest_hour_count = max_by("hours", successful_payload_id)
    return attempts_df.groupBy(*REQUEST).agg(
        count("*").alias("attempts"),
        count_if(successful_payload_id.isNull()).alias("failures"),
        F.max(successful_payload_id).alias("best_payload_id"),
        when(latest_hour_count > 0, "done")
        .when(latest_hour_count == 0, "empty")
        .otherwise("retry")
        .alias("state"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def stream_traffic_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = SERIES_BUCKETS,
    compaction_threshold_percent: int = COMPACTION_THRESHOLD_PERCENT,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily totals per station from hourly rows that include duplicates, revisions and late backfills."""
    query_dir = f"{resolve_output_dir(spark, out_dir)}/stream_traffic_daily"
    base_table = PartitionedTable(
        spark, f"{query_dir}/days", DAYS_SCHEMA, trunc("day", "month"), "id", buckets
    )
    daily_table = MergeOnReadTable(
        base_table, ["id", "day"], compaction_threshold_percent
    )
    daily_table.fill(
        aggregate_daily_totals(
            read_table_stream(spark, data_dir, "traffic_hours", trigger)
        ),
        f"{query_dir}/checkpoint",
        trigger,
    )
    return daily_table.read()


def stream_request_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = SERIES_BUCKETS,
    compaction_threshold_percent: int = COMPACTION_THRESHOLD_PERCENT,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a ledger of attempt counts and state per traffic request, so the downloader knows what to retry.

    Redelivered responses are deduplicated before parsing.
    """
    query_dir = f"{resolve_output_dir(spark, out_dir)}/stream_request_ledger"
    base_table = PartitionedTable(
        spark,
        f"{query_dir}/ledger",
        REQUEST_STATE_SCHEMA,
        utc_month("window_start"),
        "id",
        buckets,
    )
    ledger_table = MergeOnReadTable(base_table, REQUEST, compaction_threshold_percent)
    attempts_df = parse_traffic(
        deduplicate_stream(
            read_table_stream(spark, data_dir, "traffic_payloads", trigger),
            DEDUP_SALT_BUCKETS,
        )
    )
    ledger_table.fill(
        aggregate_request_states(attempts_df.withColumn("hours", array_size("hours"))),
        f"{query_dir}/checkpoint",
        trigger,
    )
    return ledger_table.read()
