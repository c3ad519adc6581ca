"""Simple models for hourly time series, each fitted with a single-pass aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from skerry.functions.aggregates import total
from skerry.functions.instants import DAY_SLOTS, day_slot


def fit_day_profile(
    hourly_df: DataFrame, value: Column, min_hours: int = 1
) -> DataFrame:
    """Return the ``expected`` value per day ``slot`` and the overall mean ``level`` for each ``id`` with enough hours.

    A slot with no observations falls back to the same hour of the other day type, and then to the overall mean.
    """
    slot = col("slot")
    station_stats = (
        hourly_df.groupBy("id", day_slot("time").alias("slot"))
        .agg(F.sum(value).alias("sum"), count(value).alias("hours"))
        .groupBy("id")
        .agg(
            F.sum("hours").alias("hours"),
            (F.sum("sum") / F.sum("hours")).alias("level"),
            map_from_entries(
                collect_list(struct(slot, col("sum") / col("hours")))
            ).alias("means"),
        )
        .filter(col("hours") >= min_hours)
    )
    expected = coalesce(
        try_element_at("means", slot),
        try_element_at("means", (slot + 24) % DAY_SLOTS),
        "level",
    )
    station_slots = station_stats.withColumn(
        "slot", explode(sequence(lit(0), lit(DAY_SLOTS - 1)))
    )
    return station_slots.select("id", "slot", expected.alias("expected"), "level")


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> dict[str, float]:
    """Fit a linear regression without an intercept and return its weights. An all-zero feature gets a weight of zero.

    Spark aggregates the normal equations, and only that small matrix is solved on the driver.
    """
    cross_products = [
        total(col(left) * col(right))
        for left in features
        for right in (*features, target)
    ]
    normal_equations = np.array(df.agg(*cross_products).first(), dtype=float).reshape(
        len(features), -1
    )
    weights, *_ = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )
    return dict(zip(features, weights.tolist(), strict=True))


def compute_prediction_errors(
    df: DataFrame, observed_col: str, predicted_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with the observation count and the mean absolute error of the model and of its baseline."""
    return df.agg(
        count(observed_col).alias("test_rows"),
        avg(F.abs(col(predicted_col) - col(observed_col))).alias("model_mae"),
        avg(F.abs(col(baseline_col) - col(observed_col))).alias("baseline_mae"),
    )
