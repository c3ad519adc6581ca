"""Jobs that relate air quality to nearby traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, posexplode, when

from skerry.functions.aggregates import correlation
from skerry.functions.instants import add_hours, utc_year
from skerry.operators.crosswalk import recode
from skerry.operators.execution import broadcast_if_small, prevent_broadcast
from skerry.operators.proximity import find_nearest_within
from skerry.operators.reshape import union_by_name
from skerry.plans.air.readings import read_hourly_values
from skerry.plans.statistics.codes import (
    anchor_codes,
    parse_centrality_classes,
    parse_municipality_code,
)
from skerry.plans.statistics.population import (
    harmonise_codes,
    aggregate_municipal_population,
)
from skerry.plans.traffic.hours import (
    read_complete_hours,
    is_complete_hour,
    get_latest_measures,
)
from skerry.plans.traffic.stations import is_vehicle_counter
from skerry.session import materialize
from skerry.sources.tables import read_table

RADIUS_KM = 5.0


def air_nearest_counter(
    spark: SparkSession, data_dir: str, *, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Match each air-quality station to the nearest vehicle counter within a radius and count the counters in range."""
    stations = read_table(spark, data_dir, "stations")
    monitors = stations.filter(col("network") == "air")
    counters = stations.filter((col("network") == "traffic") & is_vehicle_counter())
    return find_nearest_within(monitors, counters, radius_km).select(
        col("id").alias("air_id"),
        col("nearest_id").alias("traffic_id"),
        "distance_km",
        col("nearby").alias("counters_nearby"),
    )


def match_nearby_counters(
    spark: SparkSession, data_dir: str, radius_km: float
) -> DataFrame:
    """Return an ``id`` to ``traffic_id`` lookup for air stations with a nearby counter, broadcast if small."""
    nearest = air_nearest_counter(spark, data_dir, radius_km=radius_km)
    return broadcast_if_small(
        nearest.select(col("air_id").alias("id"), "traffic_id").dropna()
    )


def read_matched_counter_hours(
    spark: SparkSession, data_dir: str, matches: DataFrame
) -> DataFrame:
    """Read ``id``, ``time`` and ``volume`` for complete hours, filtering to matched counters before deduplicating."""
    counter_ids = matches.select(col("traffic_id").alias("id"))
    raw_hours = read_table(spark, data_dir, "traffic_hours").join(
        counter_ids, "id", "left_semi"
    )
    return (
        get_latest_measures(raw_hours)
        .filter(is_complete_hour())
        .select("id", "time", "volume")
    )


def air_traffic_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_km: float = RADIUS_KM,
    max_lag: int = 3,
    min_pairs: int = 24,
) -> DataFrame:
    """Correlate each pollutant with traffic volume at the nearest counter, at lags of 0 to ``max_lag`` hours."""
    matches = match_nearby_counters(spark, data_dir, radius_km)
    lag_col = col("lag_hours")
    lags = list(range(max_lag + 1))
    lagged_volumes = (
        read_matched_counter_hours(spark, data_dir, matches)
        .withColumn("lag_hours", explode(lit(lags)))
        .groupBy(
            col("id").alias("traffic_id"), add_hours(col("time"), lag_col).alias("time")
        )
        .agg(
            array(*[F.max(when(lag_col == lag, col("volume"))) for lag in lags]).alias(
                "volumes"
            )
        )
    )
    return (
        read_hourly_values(spark, data_dir)
        .join(matches, "id")
        .join(prevent_broadcast(lagged_volumes), ["traffic_id", "time"])
        .select("*", posexplode("volumes").alias("lag_hours", "volume"))
        .filter(col("volume").isNotNull())
        .groupBy(col("id").alias("air_id"), "component", "lag_hours", "traffic_id")
        .agg(
            count("*").alias("pairs"),
            correlation("value", "volume").alias("correlation"),
            avg("value").alias("mean_value"),
            avg("volume").alias("mean_volume"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def municipal_environment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join traffic, NO2, population and centrality by year and municipality, using codes as of the anchor date.

    Hourly data is pre-aggregated to station-years before any join, so large cities do not cause skew.
    """
    stations = read_table(spark, data_dir, "stations")
    code_mapping = materialize(
        anchor_codes(read_table(spark, data_dir, "code_changes"))
    )
    station_municipalities = stations.select(
        "id", "kind", parse_municipality_code("municipality").alias("munid")
    ).dropna(subset="munid")

    def aggregate_station_years(hourly_df: DataFrame, value_col: str) -> DataFrame:
        grouped = hourly_df.groupBy("id", utc_year("time").alias("year"))
        return grouped.agg(
            F.sum(value_col).alias(value_col), count("*").alias(f"{value_col}_hours")
        )

    no2 = (
        read_hourly_values(spark, data_dir)
        .filter(col("component") == "NO2")
        .withColumnRenamed("value", "no2")
    )
    environment = (
        union_by_name(
            [
                aggregate_station_years(read_complete_hours(spark, data_dir), "volume"),
                aggregate_station_years(no2, "no2"),
            ]
        )
        .join(recode(station_municipalities, "munid", code_mapping), "id")
        .filter(is_vehicle_counter() | col("no2").isNotNull())
        .groupBy("year", "munid")
        .agg(
            count("volume").alias("counters"),
            (F.sum("volume") / F.sum("volume_hours")).alias("mean_volume"),
            count("no2").alias("monitors"),
            (F.sum("no2") / F.sum("no2_hours")).alias("mean_no2"),
        )
    )
    population = (
        harmonise_codes(
            aggregate_municipal_population(read_table(spark, data_dir, "cube_cells")),
            code_mapping,
        )
        .groupBy("year", "munid")
        .agg(F.sum("population").alias("population"))
    )
    return (
        environment.join(population, ["year", "munid"], "left")
        .join(
            parse_centrality_classes(read_table(spark, data_dir, "lookup_docs")),
            "munid",
            "left",
        )
        .select(*environment.columns, "population", "centrality")
    )
