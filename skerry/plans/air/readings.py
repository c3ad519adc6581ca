"""Hourly pollutant values and the statistics required by air-quality regulations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    struct,
    unix_seconds,
    when,
)

from skerry.functions.instants import (
    to_epoch_hour,
    from_epoch_hour,
    utc_day_start,
    utc_date,
    utc_year,
)
from skerry.operators.reshape import pivot_columns
from skerry.operators.series import aggregate_rolling_windows
from skerry.operators.versions import get_max_per_timestamp
from skerry.sources.tables import read_table

SERIES_KEYS = ["id", "component"]
COMPONENTS = ["NO2", "NO", "NOx", "PM10", "PM2.5", "O3", "SO2", "CO"]

# Limit values in micrograms per cubic metre, and the minimum number of hours for a valid daily mean.
HOURLY_LIMITS = {"NO2": 200.0, "SO2": 350.0}
DAILY_LIMITS = {"PM10": 50.0, "PM2.5": 25.0}
MIN_HOURS_PER_DAY = 18

PERCENTILES = (50, 90, 98, 99)


def is_valid() -> Column:
    """Check that a reading's value is finite and non-negative; sensors report failures as negative values."""
    return (col("value") >= 0) & (col("value") < float("inf"))


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored readings that have a component, a timestamp and a valid value."""
    readings = read_table(spark, data_dir, "air_hours")
    return readings.filter(
        col("component").isNotNull() & col("time").isNotNull() & is_valid()
    )


def read_hourly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one ``value`` per station, component and hour, keeping the maximum if several sensors reported."""
    return get_max_per_timestamp(
        read_valid_readings(spark, data_dir), SERIES_KEYS, "time", "value"
    )


def air_components_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the readings to one row per station and hour, with one column per pollutant."""
    column_names = {
        component: component.lower().replace(".", "_") for component in COMPONENTS
    }
    readings = read_valid_readings(spark, data_dir).filter(
        col("component").isin(COMPONENTS)
    )
    return readings.groupBy("id", "time").agg(
        *pivot_columns("component", col("value"), column_names, F.max)
    )


def air_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly values into statistics per UTC day, and flag the days with enough hours as valid."""
    peak_time = max_by("time", struct("value", -unix_seconds("time")))
    return (
        read_hourly_values(spark, data_dir)
        .groupBy(*SERIES_KEYS, utc_date("time").alias("day"))
        .agg(
            count("*").alias("hours"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            peak_time.alias("peak_time"),
        )
        .withColumn("valid", col("hours") >= MIN_HOURS_PER_DAY)
    )


def air_limit_exceedances(
    spark: SparkSession,
    data_dir: str,
    *,
    hourly_limits: Mapping[str, float] = HOURLY_LIMITS,
    daily_limits: Mapping[str, float] = DAILY_LIMITS,
) -> DataFrame:
    """Count the hours, or valid days, that exceed the limit for each station, pollutant and year."""
    if conflicting_components := hourly_limits.keys() & daily_limits.keys():
        raise ValueError(
            f"Give either an hourly or a daily limit for {', '.join(sorted(conflicting_components))}"
        )
    limits = {**hourly_limits, **daily_limits}
    limit = map_from_arrays(lit(list(limits)), lit(list(map(float, limits.values()))))[
        col("component")
    ]
    hourly_values = read_hourly_values(spark, data_dir)
    daily_means = (
        hourly_values.filter(col("component").isin(list(daily_limits)))
        .groupBy(*SERIES_KEYS, utc_day_start(utc_date("time")).alias("time"))
        .agg(F.round(avg("value"), 6).alias("value"), count("*").alias("hours"))
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
        .drop("hours")
    )
    exceeds_limit = col("value") > limit
    return (
        hourly_values.filter(col("component").isin(list(hourly_limits)))
        .unionByName(daily_means)
        .groupBy(*SERIES_KEYS, utc_year("time").alias("year"))
        .agg(
            count("*").alias("periods"),
            count_if(exceeds_limit).alias("exceedances"),
            F.min(when(exceeds_limit, col("time"))).alias("first_exceedance"),
            F.max("value").alias("worst"),
        )
    )


def air_ozone_eight_hour_max(
    spark: SparkSession, data_dir: str, *, width: int = 8, min_hours: int = 6
) -> DataFrame:
    """Compute each station's daily maximum rolling eight-hour ozone mean. A window belongs to the day it ends on."""
    ozone = read_hourly_values(spark, data_dir).filter(col("component") == "O3")
    aggregates = [count("*").alias("hours"), avg("value").alias("mean")]
    return (
        aggregate_rolling_windows(
            ozone, ["id"], to_epoch_hour("time"), width, *aggregates
        )
        .filter(col("hours") >= min_hours)
        .groupBy("id", utc_date(from_epoch_hour(col("last"))).alias("day"))
        .agg(count("*").alias("windows"), F.max("mean").alias("max_mean"))
    )


def air_percentiles_approx(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate yearly percentiles per pollutant over all readings, with a relative rank error of ``1 / accuracy``."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        read_valid_readings(spark, data_dir)
        .groupBy("component", utc_year("time").alias("year"))
        .agg(
            count("*").alias("readings"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
    )
