"""Day-ahead and actual load per bidding zone."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    struct,
    when,
)

from skerry.functions.aggregates import varies
from skerry.functions.instants import floor_hour, utc_month, utc_year
from skerry.functions.numbers import integers
from skerry.operators.reshape import pivot_columns
from skerry.plans.power.generation import generation_hourly
from skerry.session import cached, meanwhile, resolve_output_dir
from skerry.sources.market import (
    ACTUAL_LOAD,
    DAY_AHEAD_LOAD,
    REQUEST_KEY,
    has_points,
    explode_market_points,
    parse_market_responses,
)
from skerry.sources.responses import get_latest_usable_responses, settled_responses
from skerry.sources.sinks import publish_table, report, save_table
from skerry.sources.tables import read_payloads

ZONE_TIME_KEY = ["bzn", "datetime"]
LOAD_COLUMN_BY_PROCESS_TYPE = {DAY_AHEAD_LOAD[1]: "day_ahead", ACTUAL_LOAD[1]: "actual"}
TRAINING_END = datetime(2024, 1, 1, tzinfo=UTC)


def _positive_or_null(column: str) -> Column:
    """Replace non-positive values with null. Zero load indicates a reporting gap and must not affect statistics."""
    return when(col(column) > 0, col(column))


def pivot_load_types(points: DataFrame) -> DataFrame:
    """Pivot to one row per zone and timestamp, with a struct of ``payload_id`` and ``quantity`` for each load type.

    Duplicates resolve to the latest response, then the largest quantity; ``conflicting`` flags differing quantities.
    A single aggregation replaces two deduplications and a full outer join.
    """
    conflict_flags = pivot_columns(
        "process_type", col("quantity"), LOAD_COLUMN_BY_PROCESS_TYPE, varies
    )
    return points.groupBy(
        col("area").alias("bzn"), col("timestamp").alias("datetime")
    ).agg(
        *pivot_columns(
            "process_type",
            struct("payload_id", "quantity"),
            LOAD_COLUMN_BY_PROCESS_TYPE,
            F.max,
        ),
        greatest(*conflict_flags).alias("conflicting"),
    )


def extract_load_quantities(pivoted: DataFrame) -> DataFrame:
    """Extract the quantity from the day-ahead and actual load structs."""
    return pivoted.select(
        *ZONE_TIME_KEY,
        *[
            col(name)["quantity"].alias(name)
            for name in LOAD_COLUMN_BY_PROCESS_TYPE.values()
        ],
    )


def compute_hourly_load(load: DataFrame) -> DataFrame:
    """Average the positive forecast and actual values per zone and UTC hour, dropping hours with no actual load."""
    return (
        load.groupBy("bzn", floor_hour("datetime").alias("hour"))
        .agg(
            avg(_positive_or_null("day_ahead")).alias("forecast_mw"),
            avg(_positive_or_null("actual")).alias("load_mw"),
        )
        .filter(col("load_mw").isNotNull())
    )


def _load(spark: SparkSession, data_dir: str, *products: tuple[str, str]) -> DataFrame:
    responses = get_latest_usable_responses(
        parse_market_responses(read_payloads(spark, data_dir, "power"), *products),
        REQUEST_KEY,
    )
    return extract_load_quantities(pivot_load_types(explode_market_points(responses)))


def publish_load(points: DataFrame, out_dir: str) -> DataFrame:
    """Write the day-ahead and actual load table, and report timestamps with conflicting values."""
    with cached(pivot_load_types(points)) as pivoted:
        report(
            extract_load_quantities(pivoted.filter("conflicting")),
            out_dir,
            "total_load_conflicts",
        )
        return publish_table(extract_load_quantities(pivoted), out_dir, "total_load")


def total_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write day-ahead and actual load per zone and timestamp, without resampling either series.

    Requests that returned no usable points and timestamps with conflicting values are reported.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    parsed = parse_market_responses(
        read_payloads(spark, data_dir, "power"), DAY_AHEAD_LOAD, ACTUAL_LOAD
    )
    with settled_responses(parsed, REQUEST_KEY, out_dir, "total_load") as responses:
        requests = responses.groupBy(*REQUEST_KEY).agg(
            F.max(col("usable") & has_points()).alias("fruitful")
        )
        empty_requests = requests.filter(~col("fruitful")).select(*REQUEST_KEY)
        with meanwhile(
            spark,
            lambda: report(
                empty_requests, out_dir, "total_load_requests_without_points"
            ),
        ):
            return publish_load(
                explode_market_points(responses.filter("usable")), out_dir
            )


def load_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-ahead forecast error metrics per zone and month from hourly means."""
    hourly_load = compute_hourly_load(
        _load(spark, data_dir, DAY_AHEAD_LOAD, ACTUAL_LOAD)
    ).filter(col("forecast_mw").isNotNull())
    error = col("forecast_mw") - col("load_mw")
    return hourly_load.groupBy("bzn", utc_month("hour").alias("month")).agg(
        count("*").alias("hours"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error) / col("load_mw")).alias("mape"),
    )


def zone_balance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare generation with load per zone and hour; ``self_supply`` above 1 indicates a surplus."""
    generation = (
        generation_hourly(spark, data_dir)
        .groupBy("bzn", "hour")
        .agg(count("*").alias("types"), F.sum("mw").alias("generation_mw"))
    )
    load = compute_hourly_load(_load(spark, data_dir, ACTUAL_LOAD)).drop("forecast_mw")
    return (
        generation.join(load, ["bzn", "hour"], "full")
        .fillna({"types": 0})
        .withColumn("self_supply", col("generation_mw") / col("load_mw"))
    )


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load reached or exceeded for each integer percentage of hours, per zone and year.

    Hours are ranked within each zone-year partition (at most 8,784 rows), and each row is exploded into the
    percentages that map to its exact rank.
    """
    hourly_load = compute_hourly_load(_load(spark, data_dir, ACTUAL_LOAD)).withColumn(
        "year", utc_year("hour")
    )
    rank_window = Window.partitionBy("bzn", "year").orderBy(desc("load_mw"))
    year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = hourly_load.withColumns(
        {"rank": row_number().over(rank_window), "hours": count("*").over(year_window)}
    )
    rank = col("rank")
    min_percent = when(rank == 1, 0).otherwise(
        floor((rank - 1) * 100 / col("hours")) + 1
    )
    percents = integers(
        min_percent.cast("int"), floor(rank * 100 / col("hours")).cast("int")
    )
    return ranked.select(
        "bzn", "year", explode(percents).alias("percent"), "hours", "load_mw"
    )


def fit_corrections(load: DataFrame) -> DataFrame:
    """Fit a linear regression of actual on day-ahead load per zone, using the identity if the forecast is constant."""
    forecast_varies = varies("day_ahead")
    return (
        load.filter((col("day_ahead") > 0) & (col("actual") > 0))
        .groupBy("bzn")
        .agg(
            count("*").alias("training_rows"),
            when(forecast_varies, regr_intercept("actual", "day_ahead"))
            .otherwise(0.0)
            .alias("intercept"),
            when(forecast_varies, regr_slope("actual", "day_ahead"))
            .otherwise(1.0)
            .alias("slope"),
        )
    )


def load_forecast_correction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit and save a linear correction model per zone, then apply it to forecasts from ``training_end`` onward."""
    out_dir = resolve_output_dir(spark, out_dir)
    is_after_training = col("datetime") >= lit(training_end)
    with cached(_load(spark, data_dir, DAY_AHEAD_LOAD, ACTUAL_LOAD)) as load:
        model = save_table(
            fit_corrections(load.filter(~is_after_training)),
            out_dir,
            "load_correction_model",
        )
        forecasts = load.filter(is_after_training & (col("day_ahead") > 0)).join(
            model, "bzn", "left"
        )
        corrected = forecasts.select(
            *load.columns,
            coalesce("training_rows", lit(0)).alias("training_rows"),
            coalesce(
                col("intercept") + col("slope") * col("day_ahead"), "day_ahead"
            ).alias("corrected"),
        )
        return save_table(corrected, out_dir, "load_forecast_correction")
