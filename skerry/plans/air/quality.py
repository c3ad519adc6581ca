"""Data quality checks on the stored air-quality readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from skerry.functions.aggregates import total
from skerry.functions.instants import to_epoch_hour, from_epoch_hour
from skerry.functions.text import fill_unknown
from skerry.operators.execution import estimate_num_partitions
from skerry.operators.series import find_runs
from skerry.plans.air.readings import SERIES_KEYS, read_hourly_values, is_valid
from skerry.sources.tables import read_table


def air_data_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per checkpoint and pollutant, counting null timestamps, invalid values and duplicates."""
    hourly_counts = (
        read_table(spark, data_dir, "air_hours")
        .groupBy(
            "id",
            "year",
            fill_unknown(col("component")).alias("component"),
            to_epoch_hour("time").alias("hour"),
        )
        .agg(
            count("*").alias("rows"),
            count_if(is_valid()).alias("valid"),
            count_if(is_valid() & col("qualitycontrolled")).alias("checked"),
        )
    )
    has_timestamp = col("hour").isNotNull()
    row_count = col("rows")
    return (
        hourly_counts.groupBy("id", "year", "component")
        .agg(
            F.sum(row_count).alias("readings"),
            total(when(~has_timestamp, row_count)).alias("untimed"),
            F.sum(row_count - col("valid")).alias("invalid"),
            total(when(has_timestamp, row_count - 1)).alias("repeats"),
            count_if(has_timestamp & (col("valid") > 0)).alias("valid_hours"),
            count_if(has_timestamp & (col("checked") > 0)).alias("checked_hours"),
            (F.max("hour") - F.min("hour") + 1).alias("span_hours"),
        )
        .withColumn("capture", col("valid_hours") / col("span_hours"))
    )


def air_stuck_runs(
    spark: SparkSession, data_dir: str, *, min_hours: int = 6
) -> DataFrame:
    """Find stuck sensors that reported an identical value for at least ``min_hours`` consecutive hours."""
    hourly_values = read_hourly_values(spark, data_dir)
    num_partitions = estimate_num_partitions(read_table(spark, data_dir, "air_hours"))
    return find_runs(
        hourly_values,
        SERIES_KEYS,
        to_epoch_hour("time"),
        min_members=min_hours,
        constant=["value"],
        tasks=num_partitions,
    ).select(
        *SERIES_KEYS,
        from_epoch_hour(col("first")).alias("first_hour"),
        from_epoch_hour(col("last")).alias("last_hour"),
        col("members").alias("hours"),
        "value",
    )
