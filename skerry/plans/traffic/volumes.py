"""Traffic volumes aggregated by local day, year and region."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lag,
    lit,
    product,
    row_number,
    struct,
    trunc,
    when,
    year,
)

from skerry.functions.instants import (
    hours_in_local_day,
    is_weekend,
    local_date,
    local_month,
)
from skerry.operators.crosswalk import recode
from skerry.plans.statistics.codes import anchor_codes, parse_municipality_code
from skerry.plans.traffic.hours import (
    read_deduplicated_hours,
    read_complete_hours,
    is_complete_hour,
)
from skerry.plans.traffic.stations import is_vehicle_counter
from skerry.sources.tables import read_table

UNKNOWN_LOCATION = -1


def compute_daily_volumes(hours: DataFrame) -> DataFrame:
    """Aggregate hours and volume per station and local day; a day is ``complete`` if all its 23 to 25 hours are."""
    return (
        hours.groupBy("id", local_date("time").alias("day"))
        .agg(
            count("*").alias("hours"),
            count_if(is_complete_hour()).alias("full_hours"),
            F.sum("volume").alias("volume"),
        )
        .withColumn("complete", col("full_hours") == hours_in_local_day("day"))
    )


def traffic_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic by local calendar day and flag the days with complete coverage."""
    return compute_daily_volumes(read_deduplicated_hours(spark, data_dir))


def traffic_average_daily(
    spark: SparkSession, data_dir: str, *, design_rank: int = 30
) -> DataFrame:
    """Compute each station's annual average daily traffic over complete days, and its design hour (the 30th busiest).

    Hours are shuffled once by station and year (at most 8,784 rows per group); ranking and aggregation reuse that
    partitioning.
    """
    rank_window = Window.partitionBy("id", "year").orderBy(desc("volume"), "time")
    ranked = (
        read_complete_hours(spark, data_dir)
        .withColumn("day", local_date("time"))
        .withColumn("year", year("day"))
        .withColumn("design", row_number().over(rank_window) == design_rank)
    )
    daily_volumes = ranked.groupBy("id", "year", "day").agg(
        when(count("*") == hours_in_local_day("day"), F.sum("volume")).alias(
            "complete_volume"
        ),
        *[
            F.max(when(col("design"), col(name))).alias(f"design_{name}")
            for name in ("volume", "time")
        ],
    )
    volume = col("complete_volume")
    return (
        daily_volumes.groupBy("id", "year")
        .agg(
            count(volume).alias("days"),
            avg(volume).alias("mean_daily"),
            avg(when(~is_weekend("day"), volume)).alias("mean_weekday"),
            avg(when(is_weekend("day"), volume)).alias("mean_weekend"),
            F.max("design_volume").alias("design_volume"),
            F.max("design_time").alias("design_time"),
        )
        .filter(col("days") > 0)
    )


def traffic_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly index over stations with data in consecutive months, so station churn has no effect."""
    vehicle_stations = read_table(spark, data_dir, "stations").filter(
        is_vehicle_counter()
    )
    monthly_averages = (
        compute_daily_volumes(read_deduplicated_hours(spark, data_dir))
        .filter("complete")
        .groupBy("id", trunc("day", "month").alias("month"))
        .agg(avg("volume").alias("level"))
        .join(vehicle_stations, "id", "left_semi")
    )
    station_window = Window.partitionBy("id").orderBy("month")
    previous_level = when(
        lag("month").over(station_window) == add_months("month", -1),
        lag("level").over(station_window),
    )
    current_total = F.sum(when(col("previous").isNotNull(), col("level")))
    previous_total = F.sum("previous")
    monthly_ratios = (
        monthly_averages.withColumn("previous", previous_level)
        .groupBy("month")
        .agg(
            count("previous").alias("matched"),
            when(
                (current_total > 0) & (previous_total > 0),
                current_total / previous_total,
            ).alias("link"),
        )
    )
    # Only one row per calendar month remains, so the unpartitioned window can safely run in a single task.
    cumulative_ratio = coalesce(product("link").over(Window.orderBy("month")), lit(1.0))
    return monthly_ratios.withColumn("traffic_index", 100 * cumulative_ratio)


def traffic_regional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly vehicle counts by municipality (as of the anchor date), county and nation."""
    vehicle_stations = read_table(spark, data_dir, "stations").filter(
        is_vehicle_counter()
    )
    station_municipalities = recode(
        vehicle_stations.select(
            "id", parse_municipality_code("municipality").alias("munid")
        ),
        "munid",
        anchor_codes(read_table(spark, data_dir, "code_changes")),
    )
    station_months = (
        read_deduplicated_hours(spark, data_dir)
        .filter(col("volume").isNotNull())
        .groupBy("id", local_month("time").alias("month"))
        .agg(count("*").alias("hours"), F.sum("volume").alias("volume"))
    )

    def build_region(level: str, code: Column) -> Column:
        return struct(
            lit(level).alias("level"),
            coalesce(code.cast("int"), lit(UNKNOWN_LOCATION)).alias("region"),
        )

    munid = col("munid")
    regions = array(
        build_region("municipality", munid),
        build_region("county", floor(munid / 100)),
        build_region("nation", lit(0)),
    )
    return (
        station_months.join(station_municipalities, "id")
        .select("month", "hours", "volume", inline(regions))
        .groupBy("month", "level", "region")
        .agg(
            count("*").alias("stations"),
            F.sum("hours").alias("hours"),
            F.sum("volume").alias("volume"),
        )
    )
