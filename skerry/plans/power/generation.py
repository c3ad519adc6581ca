"""Generation, installed capacity and forecasts per bidding zone and production type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    struct,
    try_divide,
    unix_micros,
    when,
)

from skerry.functions.instants import (
    MICROS_PER_MINUTE,
    floor_hour,
    to_epoch_hour,
    utc_month,
)
from skerry.operators.series import as_of_join, add_trailing_aggregates
from skerry.operators.versions import get_max_per_timestamp
from skerry.session import resolve_output_dir
from skerry.sources.lookups import parse_code_table
from skerry.sources.market import (
    CAPACITY,
    FORECAST,
    GENERATION,
    REQUEST_KEY,
    explode_market_points,
    parse_market_responses,
)
from skerry.sources.responses import get_latest_usable_responses, settled_responses
from skerry.sources.sinks import publish_table
from skerry.sources.tables import read_payloads, read_table

SERIES_KEY = ["bzn", "prodtype"]


def extract_generation_points(
    responses: DataFrame, lookup_docs: DataFrame, legacy_times: bool = False
) -> DataFrame:
    """Explode responses into points with the production type's short name, or null if the type is missing or unknown.

    ``legacy_times`` reproduces the timestamps of older exports, which spaced 15-minute points one hour apart.
    """
    type_lookup = parse_code_table(lookup_docs, "production_types").select(
        col("code").alias("psrtype"), col("short_name").alias("prodtype")
    )
    timestamp = col("legacy_timestamp" if legacy_times else "timestamp")
    return (
        explode_market_points(responses)
        .join(type_lookup, "psrtype", "left")
        .select(
            col("area").alias("bzn"),
            "prodtype",
            timestamp.alias("timestamp"),
            "quantity",
        )
    )


def compute_hourly_means(points: DataFrame) -> DataFrame:
    """Compute mean ``mw`` per series and UTC ``hour``, deduplicating timestamps by keeping the maximum quantity."""
    return (
        get_max_per_timestamp(
            points.filter(col("prodtype").isNotNull()),
            SERIES_KEY,
            "timestamp",
            "quantity",
            minutes=15,
        )
        .groupBy(*SERIES_KEY, floor_hour("timestamp").alias("hour"))
        .agg(count("*").alias("instants"), avg("quantity").alias("mw"))
    )


def _read_latest_responses(
    spark: SparkSession, data_dir: str, product: tuple[str, str]
) -> DataFrame:
    return get_latest_usable_responses(
        parse_market_responses(read_payloads(spark, data_dir, "power"), product),
        REQUEST_KEY,
    )


def _read_generation_points(
    spark: SparkSession, data_dir: str, product: tuple[str, str]
) -> DataFrame:
    return extract_generation_points(
        _read_latest_responses(spark, data_dir, product),
        read_table(spark, data_dir, "lookup_docs"),
    )


def _publish_generation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    product: tuple[str, str],
    table_name: str,
) -> DataFrame:
    out_dir = resolve_output_dir(spark, out_dir)
    parsed = parse_market_responses(read_payloads(spark, data_dir, "power"), product)
    with settled_responses(parsed, REQUEST_KEY, out_dir, table_name) as responses:
        points = extract_generation_points(
            responses.filter("usable"), read_table(spark, data_dir, "lookup_docs")
        )
        return publish_table(points, out_dir, table_name)


def generation_by_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write actual generation per zone, production type and time from the latest usable response to each request."""
    return _publish_generation(
        spark, data_dir, out_dir, GENERATION, "generation_by_type"
    )


def installed_capacity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write installed capacity per zone and production type, timestamped at the start of its period."""
    return _publish_generation(spark, data_dir, out_dir, CAPACITY, "installed_capacity")


def generation_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the year-ahead forecast per zone and production type, without merging series of the same type."""
    return _publish_generation(
        spark, data_dir, out_dir, FORECAST, "generation_forecast"
    )


def generation_legacy_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual generation with the timestamps of older exports, to reproduce analyses based on them."""
    lookup_docs = read_table(spark, data_dir, "lookup_docs")
    return extract_generation_points(
        _read_latest_responses(spark, data_dir, GENERATION),
        lookup_docs,
        legacy_times=True,
    )


def generation_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points with incorrect legacy timestamps per zone and month, and report the maximum shift."""
    shift_micros = F.abs(unix_micros("timestamp") - unix_micros("legacy_timestamp"))
    return (
        explode_market_points(_read_latest_responses(spark, data_dir, GENERATION))
        .groupBy(col("area").alias("bzn"), utc_month("timestamp").alias("month"))
        .agg(
            count("*").alias("points"),
            count_if(shift_micros > 0).alias("shifted"),
            floor(F.max(shift_micros) / MICROS_PER_MINUTE).alias("max_shift_minutes"),
            F.max("legacy_timestamp").alias("legacy_last"),
        )
    )


def generation_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample 15-, 30- and 60-minute generation data to one hourly series per zone and production type."""
    return compute_hourly_means(_read_generation_points(spark, data_dir, GENERATION))


def generation_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly energy, share of the zone total and maximum hourly ramp per zone and production type."""
    hourly = generation_hourly(spark, data_dir).select(*SERIES_KEY, "hour", "mw")
    lagged = add_trailing_aggregates(
        hourly, SERIES_KEY, to_epoch_hour("hour"), {"hour_before": (F.max("mw"), 1, 1)}
    )
    monthly = lagged.groupBy(*SERIES_KEY, utc_month("hour").alias("month")).agg(
        count("*").alias("hours"),
        F.sum("mw").alias("energy_mwh"),
        F.max(F.abs(col("mw") - col("hour_before"))).alias("max_ramp_mw"),
    )
    share = try_divide(
        "energy_mwh", F.sum("energy_mwh").over(Window.partitionBy("bzn", "month"))
    )
    return monthly.select(
        *SERIES_KEY, "month", "hours", "energy_mwh", share.alias("share"), "max_ramp_mw"
    )


def capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly capacity factors, as-of joining each hour to the latest capacity with no lookback limit."""
    first_whole_hour = (
        to_epoch_hour(col("timestamp") - expr("INTERVAL 1 MICROSECOND")) + 1
    )
    capacities = (
        _read_generation_points(spark, data_dir, CAPACITY)
        .filter(col("prodtype").isNotNull())
        .groupBy(*SERIES_KEY, first_whole_hour.alias("position"))
        .agg(F.max(struct("timestamp", "quantity"))["quantity"].alias("capacity"))
    )
    hourly = generation_hourly(spark, data_dir).select(
        *SERIES_KEY, "hour", "mw", to_epoch_hour("hour").alias("position")
    )
    has_capacity = col("capacity") > 0
    return (
        as_of_join(hourly, capacities, SERIES_KEY, "position")
        .groupBy(*SERIES_KEY, utc_month("hour").alias("month"))
        .agg(
            count("*").alias("hours"),
            count_if(has_capacity).alias("rated_hours"),
            (
                F.sum(when(has_capacity, col("mw")))
                / F.sum(when(has_capacity, col("capacity")))
            ).alias("capacity_factor"),
        )
    )
