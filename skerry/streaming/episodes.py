"""Incremental detection of high particulate pollution episodes, merging episodes that a late reading connects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from skerry.functions.instants import (
    add_hours,
    to_epoch_hour,
    from_epoch_hour,
    utc_day_start,
    utc_month,
)
from skerry.functions.numbers import is_finite
from skerry.operators.execution import broadcast_if_small
from skerry.operators.series import find_runs
from skerry.session import resolve_output_dir
from skerry.sources.incremental import SERIES_BUCKETS, PartitionedTable
from skerry.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_foreach_batch

HIGH_HOURS_SCHEMA = "id BIGINT, time TIMESTAMP, value DOUBLE"
EPISODES_SCHEMA = "id BIGINT, first_hour TIMESTAMP, last_hour TIMESTAMP, high_hours BIGINT, peak DOUBLE"
# Episodes are not partitioned by time, so they use more station buckets than the hourly table.
EPISODE_BUCKET_FACTOR = 4


def _max_hourly_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("id", "time").agg(F.max("value").alias("value"))


def find_episodes(high_hours: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize each station's high hours into episodes, with consecutive readings at most ``max_gap`` hours apart."""
    return find_runs(
        high_hours, ["id"], to_epoch_hour("time"), max_step=max_gap, maxima=["value"]
    ).select(
        "id",
        from_epoch_hour(col("first")).alias("first_hour"),
        from_epoch_hour(col("last")).alias("last_hour"),
        col("members").alias("high_hours"),
        col("value").alias("peak"),
    )


def update_episodes(
    stored: DataFrame,
    changed_ranges: DataFrame,
    high_hours: PartitionedTable,
    max_gap: int,
) -> DataFrame:
    """Recompute the episodes in each station's changed range, ``since`` to ``until``, and keep all others.

    Each range is first extended to cover the stored episodes it overlaps, so that no episode is split.
    """
    since, until = col("since"), col("until")
    joined_df = stored.join(changed_ranges, "id", "left")
    is_stale = ((col("last_hour") >= since) & (col("first_hour") <= until)).eqNullSafe(
        True
    )
    recompute_ranges = broadcast_if_small(
        changed_ranges.union(
            joined_df.filter(is_stale).select("id", "first_hour", "last_hour")
        )
        .groupBy("id")
        .agg(F.min(since).alias("since"), F.max(until).alias("until"))
    )
    month_sequence = sequence(
        utc_month(since), utc_month(until), expr("INTERVAL 1 MONTH")
    )
    months = recompute_ranges.select("id", explode(month_sequence).alias("month"))
    affected_hours = high_hours.read(
        high_hours.touched_by(months.withColumn("time", utc_day_start("month")))
    )
    recomputed_df = find_episodes(
        affected_hours.join(recompute_ranges, "id").filter(
            col("time").between(since, until)
        ),
        max_gap,
    )
    return joined_df.filter(~is_stale).drop("since", "until").unionByName(recomputed_df)


def stream_air_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    component: str = "PM10",
    threshold: float = 50.0,
    max_gap: int = 3,
    buckets: int = SERIES_BUCKETS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each station's episodes above ``threshold`` as readings arrive. Late data is never dropped."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/stream_air_episodes"
    hours_table = PartitionedTable(
        spark,
        f"{job_dir}/high_hours",
        HIGH_HOURS_SCHEMA,
        utc_month("time"),
        "id",
        buckets,
    )
    episode_buckets = EPISODE_BUCKET_FACTOR * buckets
    episodes_table = PartitionedTable(
        spark, f"{job_dir}/episodes", EPISODES_SCHEMA, lit("all"), "id", episode_buckets
    )

    def upsert_batch(batch: DataFrame) -> None:
        if hours_table.merge(
            _max_hourly_readings(batch),
            lambda stored, incoming: _max_hourly_readings(stored.unionByName(incoming)),
        ):
            changed_ranges = batch.groupBy("id").agg(
                add_hours(F.min("time"), -max_gap).alias("since"),
                add_hours(F.max("time"), max_gap).alias("until"),
            )
            episodes_table.merge(
                changed_ranges,
                lambda stored, ranges: update_episodes(
                    stored, ranges, hours_table, max_gap
                ),
            )

    exceeds_threshold = (
        (col("component") == component)
        & (col("value") > threshold)
        & is_finite("value")
    )
    run_foreach_batch(
        spark,
        data_dir,
        "air_hours",
        job_dir,
        upsert_batch,
        pace,
        exceeds_threshold & col("time").isNotNull(),
    )
    return episodes_table.read()
