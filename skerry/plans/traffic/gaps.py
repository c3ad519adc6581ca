"""Detect, interpolate and impute missing hourly traffic volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofmonth,
    greatest,
    lit,
    when,
)

from skerry.functions.instants import day_slot, to_epoch_hour, from_epoch_hour, utc_date
from skerry.operators.models import fit_day_profile, compute_prediction_errors
from skerry.operators.series import interpolate, add_previous_row
from skerry.plans.traffic.hours import read_deduplicated_hours, is_complete_hour
from skerry.session import cached, resolve_output_dir
from skerry.sources.sinks import report, save_table
from skerry.sources.tables import read_table

HELD_OUT_DAYS = (10, 20, 30)


def _read_indexed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deduplicated_hours(spark, data_dir).select(
        "id", to_epoch_hour("time").alias("hour"), "volume"
    )


def traffic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with a null volume or a missing row within each station's time range.

    No date spine is generated: each outage is keyed by the last measured hour before it and ends at the next one.
    """
    hour = col("hour")
    has_volume = col("volume").isNotNull()
    start = col("start")
    hours = add_previous_row(
        _read_indexed_hours(spark, data_dir),
        ["id"],
        hour,
        ["hour"],
        "before",
        among=has_volume,
    )
    outages = (
        hours.withColumn("start", col("before.hour") + 1)
        .filter(~(has_volume & start.eqNullSafe(hour)))
        .groupBy("id", "start")
        .agg(
            coalesce(start, F.min(hour)).alias("first"),
            F.max(hour - has_volume.cast("int")).alias("last"),
            count_if(~has_volume).alias("empty_rows"),
        )
    )
    duration = col("last") - col("first") + 1
    return outages.filter(duration > 0).select(
        "id",
        from_epoch_hour(col("first")).alias("first_hour"),
        from_epoch_hour(col("last")).alias("last_hour"),
        duration.alias("hours"),
        (duration - col("empty_rows")).alias("absent_hours"),
    )


def traffic_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station to a continuous hourly series and linearly interpolate missing volumes."""
    spans = (
        read_table(spark, data_dir, "traffic_hours")
        .filter(col("time").isNotNull())
        .groupBy("id")
        .agg(
            to_epoch_hour(F.min("time")).alias("first"),
            to_epoch_hour(F.max("time")).alias("last"),
        )
    )
    interpolated = interpolate(
        _read_indexed_hours(spark, data_dir), spans, ["id"], "hour", "volume"
    )
    return interpolated.select(
        "id", from_epoch_hour(col("hour")).alias("time"), "volume", "source"
    )


def traffic_volume_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_training_hours: int = 168
) -> DataFrame:
    """Impute volumes for unmeasured and partially covered hours from each station's weekday and weekend profile.

    Complete hours on three days of each month are held out as a test set and also predicted. The profiles are saved,
    and their test error is reported alongside that of a station-mean baseline.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    is_held_out = dayofmonth(utc_date("time")).isin(*HELD_OUT_DAYS)
    hours = read_deduplicated_hours(spark, data_dir).select(
        "id",
        "time",
        when(~is_complete_hour(), "gap").when(is_held_out, "test").alias("role"),
        when(is_complete_hour(), col("volume")).alias("volume"),
    )
    with cached(hours):
        profiles = fit_day_profile(
            hours.filter(col("role").isNull()), col("volume"), min_training_hours
        )
        model = save_table(profiles, out_dir, "traffic_volume_model")
        hours_to_predict = hours.filter(col("role").isNotNull()).withColumn(
            "slot", day_slot("time")
        )
        predicted = greatest("expected", lit(0.0)).alias("predicted")
        predictions = hours_to_predict.join(model, ["id", "slot"]).select(
            *hours.columns, predicted, "level"
        )
        predictions = save_table(predictions, out_dir, "traffic_volume_imputation")
    report(
        compute_prediction_errors(predictions, "volume", "predicted", "level"),
        out_dir,
        "traffic_volume_errors",
    )
    return predictions.drop("level")
