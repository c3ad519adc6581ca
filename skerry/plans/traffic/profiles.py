"""Time-of-day traffic profiles and anomaly detection per station.

Only complete hours are used. Each group has at most one hour per day, so exact medians are cheap at any scale.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    median,
    row_number,
    size,
    transform,
    try_divide,
    weekday,
    when,
)

from skerry.functions.aggregates import collect_ordered
from skerry.functions.instants import DAY_SLOTS, day_slot, local_date, local_hour
from skerry.operators.clustering import (
    assign_clusters,
    cluster_means,
    euclidean_distance,
)
from skerry.plans.traffic.hours import read_complete_hours
from skerry.session import materialize, resolve_output_dir
from skerry.sources.sinks import save_table


def traffic_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean volume, median volume and share of weekly traffic by local weekday and hour."""
    rank_window = Window.partitionBy("id", "weekday", "hour").orderBy("volume")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = (
        F.abs(
            2 * row_number().over(rank_window) - count("*").over(unbounded_window) - 1
        )
        <= 1
    )
    return (
        read_complete_hours(spark, data_dir)
        .withColumns(
            {"weekday": weekday(local_date("time")) + 1, "hour": local_hour("time")}
        )
        .withColumn("middle", is_median_row)
        .groupBy("id", "weekday", "hour")
        .agg(
            count("*").alias("samples"),
            avg("volume").alias("mean_volume"),
            avg(when(col("middle"), col("volume"))).alias("median_volume"),
        )
        .withColumn(
            "share",
            try_divide(
                "mean_volume", F.sum("mean_volume").over(Window.partitionBy("id"))
            ),
        )
    )


def traffic_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 6.0, min_hours: int = 10
) -> DataFrame:
    """Flag volumes more than ``threshold`` median absolute deviations from the median for their time of day."""
    slot_window = Window.partitionBy("id", "slot")
    deviation = col("volume") - col("typical")
    return (
        read_complete_hours(spark, data_dir)
        .withColumn("slot", day_slot("time"))
        .withColumns(
            {
                "typical": median("volume").over(slot_window),
                "hours": count("*").over(slot_window),
            }
        )
        .filter(col("hours") >= min_hours)
        .withColumn("spread", median(F.abs(deviation)).over(slot_window))
        .filter(F.abs(deviation) > threshold * greatest("spread", lit(1.0)))
        .select("id", "time", "volume", "typical", "spread")
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
    )


def build_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's ``profile`` of 48 mean volumes normalised to sum to 1, skipping stations missing a slot."""
    return (
        read_complete_hours(spark, data_dir)
        .groupBy("id", day_slot("time").alias("slot"))
        .agg(avg("volume").alias("volume"))
        .groupBy("id")
        .agg(
            collect_ordered("slot", "volume").alias("means"),
            F.sum("volume").alias("sum"),
        )
        .filter((size("means") == DAY_SLOTS) & (col("sum") > 0))
        .select(
            "id", transform("means", lambda mean: mean / col("sum")).alias("profile")
        )
    )


def traffic_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, clusters: int = 4
) -> DataFrame:
    """Cluster stations by daily profile, save the centroids, and return each station's distance to its centroid."""
    clustered = assign_clusters(
        materialize(build_daily_profiles(spark, data_dir)), "profile", clusters
    )
    centroids = save_table(
        cluster_means(clustered, "profile"),
        resolve_output_dir(spark, out_dir),
        "cluster_profiles",
    )
    centroid_distance = euclidean_distance(col("profile"), col("mean"))
    return clustered.join(centroids, "cluster").select(
        "id", "cluster", centroid_distance.alias("distance")
    )
