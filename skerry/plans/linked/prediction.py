"""Three-hour-ahead prediction of hourly nitrogen dioxide (NO2).

The model works on a log scale. Each station's weekday and weekend profile gives the expected value for the hour. A
linear regression shared by all stations adjusts it using recent deviations from that profile and the traffic at the
station's nearest counter.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expm1, greatest, least, lit, log1p

from skerry.functions.instants import day_slot, to_epoch_hour
from skerry.operators.execution import prevent_broadcast
from skerry.operators.models import (
    fit_day_profile,
    fit_least_squares,
    compute_prediction_errors,
)
from skerry.operators.series import add_trailing_aggregates
from skerry.plans.air.readings import read_hourly_values
from skerry.plans.linked.exposure import (
    RADIUS_KM,
    read_matched_counter_hours,
    match_nearby_counters,
)
from skerry.session import cached, resolve_output_dir
from skerry.sources.sinks import report, save_table

TRAINING_END = datetime(2024, 1, 1, tzinfo=UTC)

# Minimum and maximum lag, in hours, of the readings averaged by each feature.
LAG_WINDOWS = {"latest": (3, 3), "recent": (3, 8), "past_day": (3, 26)}
FEATURES = [*LAG_WINDOWS, "traffic"]

# Deviations are clipped so that a spike or a spurious zero does not propagate into the following hours.
MAX_DEVIATION = 1.5


def _with_deviation(
    hourly_df: DataFrame, value: Column, profile: DataFrame
) -> DataFrame:
    deviation = greatest(
        least(value - col("expected"), lit(MAX_DEVIATION)), lit(-MAX_DEVIATION)
    )
    return (
        hourly_df.withColumn("slot", day_slot("time"))
        .join(profile, ["id", "slot"])
        .withColumn("departure", deviation)
    )


def _with_features(no2: DataFrame, matches: DataFrame, volumes: DataFrame) -> DataFrame:
    """Add lagged NO2 deviations and the current traffic deviation, filling missing features with zero."""
    lag_aggregates = {
        name: (avg("departure"), *lag_bounds)
        for name, lag_bounds in LAG_WINDOWS.items()
    }
    traffic = volumes.select(
        col("id").alias("traffic_id"), "time", col("departure").alias("traffic")
    )
    return (
        add_trailing_aggregates(no2, ["id"], to_epoch_hour("time"), lag_aggregates)
        .join(matches, "id", "left")
        .join(prevent_broadcast(traffic), ["traffic_id", "time"], "left")
        .fillna(0.0, FEATURES)
    )


def _predict(features_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    log_prediction = col("expected") + sum(
        weight * col(name) for name, weight in weights.items()
    )
    predicted = greatest(expm1(log_prediction), lit(0.0))
    return features_df.select(
        "id", "time", "observed", "baseline", predicted.alias("predicted")
    )


def no2_hourly_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_end: datetime = TRAINING_END,
    min_training_hours: int = 168,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Fit the model on the hours before ``training_end`` and predict all remaining hours.

    Saves the profiles and weights, and reports the prediction error against a baseline of each station's training mean.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    is_training = col("time") < lit(training_end)
    log_no2 = log1p("observed")
    log_volume = log1p(greatest("volume", lit(0)))
    no2 = read_hourly_values(spark, data_dir).filter(col("component") == "NO2")
    no2 = no2.select("id", "time", col("value").alias("observed"))
    matches = match_nearby_counters(spark, data_dir, radius_km)
    with cached(no2), cached(
        read_matched_counter_hours(spark, data_dir, matches)
    ) as volumes:
        baselines = (
            no2.filter(is_training).groupBy("id").agg(avg("observed").alias("baseline"))
        )
        no2_profile = fit_day_profile(
            no2.filter(is_training), log_no2, min_training_hours
        ).join(baselines, "id")
        traffic_profile = fit_day_profile(volumes.filter(is_training), log_volume)
        features_df = _with_features(
            _with_deviation(
                no2, log_no2, save_table(no2_profile, out_dir, "no2_model/no2_profile")
            ),
            matches,
            _with_deviation(
                volumes,
                log_volume,
                save_table(traffic_profile, out_dir, "no2_model/traffic_profile"),
            ),
        )
        with cached(features_df):
            weights = fit_least_squares(
                features_df.filter(is_training), FEATURES, "departure"
            )
            predictions = save_table(
                _predict(features_df.filter(~is_training), weights),
                out_dir,
                "no2_hourly_prediction",
            )

    weight_cols = [lit(weight).alias(name) for name, weight in weights.items()]
    save_table(spark.range(1).select(weight_cols), out_dir, "no2_model/weights")
    report(
        compute_prediction_errors(predictions, "observed", "predicted", "baseline"),
        out_dir,
        "no2_prediction_errors",
    )
    return predictions
