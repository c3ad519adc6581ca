"""Estimate the amount of duplication in the raw hourly table without deduplicating it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    xxhash64,
)

from skerry.functions.instants import utc_month
from skerry.sources.tables import read_table

# 2**14 registers give a relative standard error of 0.8 percent.
SKETCH_BITS = 14


def traffic_distinct_hours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct station and station-hour counts, and exact row counts, by month, year and overall.

    Monthly HyperLogLog sketches are built in one pass and merged for the yearly and overall estimates, so no raw rows
    are shuffled.
    """
    sketch_inputs = {"stations": col("id"), "station_hours": xxhash64("id", "time")}
    monthly_sketches = (
        read_table(spark, data_dir, "traffic_hours")
        .filter(col("time").isNotNull())
        .groupBy(utc_month("time").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
    )
    month = col("month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
    )
