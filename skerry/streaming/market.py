"""Streaming upserts that keep the latest value of every market point.

Each stored value carries its source ``payload_id``. A merge takes the maximum by that id, which makes it idempotent
and independent of batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skerry.functions.instants import utc_month
from skerry.functions.text import fill_unknown
from skerry.plans.power.load import (
    ZONE_TIME_KEY,
    LOAD_COLUMN_BY_PROCESS_TYPE,
    pivot_load_types,
    extract_load_quantities,
)
from skerry.session import resolve_output_dir
from skerry.sources.incremental import SERIES_BUCKETS, PartitionedTable
from skerry.sources.market import (
    ACTUAL_LOAD,
    DAY_AHEAD_LOAD,
    GENERATION,
    is_product,
    explode_market_points,
    parse_market_responses,
)
from skerry.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_foreach_batch

LATEST_POINT_TYPE = "STRUCT<payload_id: BIGINT, quantity: DOUBLE>"
GENERATION_KEY = ["bzn", "psrtype", "timestamp"]


def _parse_batch_points(batch: DataFrame, *products: tuple[str, str]) -> DataFrame:
    return explode_market_points(
        parse_market_responses(batch, *products).filter("usable")
    )


def stream_generation_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = SERIES_BUCKETS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert generation points as original and revised documents arrive in any order."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/stream_generation_upsert"
    schema = (
        f"bzn STRING, psrtype STRING, timestamp TIMESTAMP, winner {LATEST_POINT_TYPE}"
    )
    table = PartitionedTable(
        spark, f"{job_dir}/points", schema, utc_month("timestamp"), "bzn", buckets
    )

    def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            stored.unionByName(incoming)
            .groupBy(*GENERATION_KEY)
            .agg(F.max("winner").alias("winner"))
        )

    def upsert_batch(batch: DataFrame) -> None:
        points = _parse_batch_points(batch, GENERATION).select(
            col("area").alias("bzn"),
            fill_unknown(col("psrtype")).alias("psrtype"),
            "timestamp",
            struct("payload_id", "quantity").alias("winner"),
        )
        table.merge(points, merge_latest)

    run_foreach_batch(
        spark,
        data_dir,
        "power_payloads",
        job_dir,
        upsert_batch,
        pace,
        is_product(GENERATION),
    )
    return table.read().select(*GENERATION_KEY, "winner.quantity", "winner.payload_id")


def stream_load_alignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = SERIES_BUCKETS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert day-ahead and actual load into one row per zone and timestamp; each value is null until it arrives."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/stream_load_alignment"
    schema = f"bzn STRING, datetime TIMESTAMP, day_ahead {LATEST_POINT_TYPE}, actual {LATEST_POINT_TYPE}"
    table = PartitionedTable(
        spark, f"{job_dir}/load", schema, utc_month("datetime"), "bzn", buckets
    )

    def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            stored.unionByName(incoming)
            .groupBy(*ZONE_TIME_KEY)
            .agg(
                *[
                    F.max(load_col).alias(load_col)
                    for load_col in LOAD_COLUMN_BY_PROCESS_TYPE.values()
                ]
            )
        )

    def upsert_batch(batch: DataFrame) -> None:
        table.merge(
            pivot_load_types(
                _parse_batch_points(batch, DAY_AHEAD_LOAD, ACTUAL_LOAD)
            ).drop("conflicting"),
            merge_latest,
        )

    run_foreach_batch(
        spark,
        data_dir,
        "power_payloads",
        job_dir,
        upsert_batch,
        pace,
        is_product(DAY_AHEAD_LOAD, ACTUAL_LOAD),
    )
    return extract_load_quantities(table.read())
