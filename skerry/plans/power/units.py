"""Hourly generation per unit, built from wide daily frames with one column per unit."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    date_add,
    dayofmonth,
    exists,
    explode,
    format_string,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    trim,
    trunc,
    when,
    year,
)

from skerry.functions.instants import (
    add_hours,
    to_epoch_hour,
    from_epoch_hour,
    utc_day_start,
    utc_date,
)
from skerry.functions.numbers import parse_number
from skerry.functions.text import UNKNOWN
from skerry.operators.execution import evaluate_once, prevent_broadcast
from skerry.operators.series import find_runs, add_trailing_aggregates
from skerry.operators.versions import get_max_per_timestamp, get_latest_rows
from skerry.plans.power.rosters import COUNTRY_DAY_KEY, UNIT_KEY, unit_rosters
from skerry.session import cached, meanwhile, resolve_output_dir
from skerry.sources.sinks import csv_writer, report, save_table
from skerry.sources.tables import read_table

# Strings that the upstream client writes into the frames: its error text, label separator and measure name.
ERROR_MARKER = "UnboundLocalError"
SEPARATOR = " | "
MEASURE_NAME = "Actual Aggregated"

SORT_ORDER = ["datetime", "country", *UNIT_KEY]


def rejection_reason() -> Column:
    """Return the reason a frame fails validation, or null if it is valid."""
    has_error = exists(
        "hours",
        lambda hour: concat_ws("\n", hour["cells"]).rlike(f"(?i){ERROR_MARKER}"),
    )
    return (
        when(coalesce(array_size("labels"), lit(0)) == 0, "no_labels")
        .when(coalesce(array_size("hours"), lit(0)) == 0, "no_hours")
        .when(has_error, "error_text")
    )


def validate_frames(frames: DataFrame) -> DataFrame:
    """Keep the latest frame per country-day and add its rejection ``reason``, which is null for accepted frames."""
    return get_latest_rows(frames, COUNTRY_DAY_KEY, "frame_id").withColumn(
        "reason", rejection_reason()
    )


def _parse_unit_label(levels: Column) -> Column:
    label = trim(concat_ws(SEPARATOR, array_remove(levels, "")))
    parts = split(label, rf"\Q{SEPARATOR}\E", 2)
    return struct(
        trim(replace(parts[0], lit(MEASURE_NAME))).alias("type"),
        coalesce(get(parts, 1), lit(UNKNOWN)).alias("generation_unit"),
    )


def melt_frames(validated: DataFrame) -> DataFrame:
    """Unpivot accepted frames to one row per hour and label. Labels are parsed once per frame, not once per cell."""
    frames = evaluate_once(
        validated.filter(col("reason").isNull()),
        "units",
        transform("labels", _parse_unit_label),
    )
    hourly_rows = frames.select("country", "units", inline("hours"))
    cells = hourly_rows.select(
        "datetime", "country", "cells", posexplode("units").alias("column", "unit")
    )
    parsed = evaluate_once(cells, "generation_mw", parse_number(get("cells", "column")))
    return parsed.select("datetime", "country", "unit.*", "generation_mw")


def _build_country_day_grid(
    frames: DataFrame,
    countries: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Build every country-day combination, defaulting to the countries and full months that the frames span."""
    start_date = coalesce(lit(first_day), trunc(F.min("day"), "month"))
    end_date = coalesce(lit(last_day), F.last_day(F.max("day")))
    date_range = frames.agg(
        when(start_date <= end_date, sequence(start_date, end_date))
    )
    if countries:
        frames = frames.sparkSession.range(1).select(
            explode(lit(list(countries))).alias("country")
        )
    days = frames.select("country").distinct().withColumn("days", date_range.scalar())
    return days.select("country", explode("days").alias("day"))


def find_gap_units(validated: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return the units for each country-day with no accepted frame, with the UTC start of the day as ``midnight``.

    Units come from the latest accepted frame in the month to date, falling back to the first roster in the month to
    date, then to a single null unit. The source is selected on one row per country-day, before units are joined.
    """
    accepted = validated.filter(col("reason").isNull())
    units = (
        accepted.select(
            *COUNTRY_DAY_KEY,
            inline(array_distinct(transform("labels", _parse_unit_label))),
        )
        .withColumn("framed", lit(True))
        .unionByName(rosters.withColumn("framed", lit(False)))
    )
    source_flags = units.groupBy(*COUNTRY_DAY_KEY).agg(
        bool_or("framed").alias("has_frame"),
        bool_or(~col("framed")).alias("has_roster"),
    )
    days = _build_country_day_grid(validated).join(
        source_flags, COUNTRY_DAY_KEY, "left"
    )
    month_to_date = Window.partitionBy("country", trunc("day", "month")).orderBy("day")
    latest_frame_day = F.max(when(col("has_frame"), col("day"))).over(month_to_date)
    first_roster_day = F.min(when(col("has_roster"), col("day"))).over(month_to_date)
    gaps = days.select(
        "country",
        "has_frame",
        utc_day_start("day").alias("midnight"),
        coalesce(latest_frame_day, first_roster_day).alias("day"),
        latest_frame_day.isNotNull().alias("framed"),
    ).filter(~col("has_frame").eqNullSafe(True))
    return gaps.join(
        prevent_broadcast(units), [*COUNTRY_DAY_KEY, "framed"], "left"
    ).select("country", "midnight", *UNIT_KEY)


def build_filler_rows(gaps: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Expand the output of ``find_gap_units`` into hourly rows with null generation."""
    return (
        gaps.withColumn("hour", explode(lit(list(range(hours_per_day)))))
        .withColumn("datetime", add_hours(col("midnight"), col("hour")))
        .select(*SORT_ORDER, lit(None).cast("double").alias("generation_mw"))
    )


def _report_rejections(validated: DataFrame, out_dir: str) -> None:
    rejected = validated.filter(col("reason").isNotNull())
    report(
        rejected.select(*COUNTRY_DAY_KEY, "frame_id", "reason"),
        out_dir,
        "rejected_frames",
    )


def month_label(day: Column) -> Column:
    """Format a date as the month label used in the monthly exports, such as ``2024-01``."""
    return substring(day.cast("string"), 1, 7)


def _compute_monthly_row_counts(
    validated: DataFrame, gaps: DataFrame, filler_hours: int
) -> DataFrame:
    """Derive row counts per country and month from frame and roster sizes, without scanning the output rows."""
    frame_counts = validated.filter(col("reason").isNull()).select(
        "country", array_size("labels"), explode("hours.datetime")
    )
    counts = frame_counts.union(
        gaps.select("country", lit(filler_hours), "midnight")
    ).toDF("country", "rows", "datetime")
    return counts.groupBy(
        "country", month_label(utc_date("datetime")).alias("month")
    ).agg(F.sum("rows").alias("rows"))


def _export_months(table: DataFrame, out_dir: str) -> None:
    month = month_label(utc_date("datetime")).alias("month")
    sort_columns = [asc_nulls_last(column) for column in SORT_ORDER]
    ordered = (
        table.repartitionByRange(*sort_columns)
        .select("*", month)
        .sortWithinPartitions("month", *sort_columns)
    )
    writer = (
        csv_writer(ordered)
        .partitionBy("month")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.save(f"{out_dir}/unit_generation_filled.csv")


def unit_generation_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reshape the accepted daily frames to long format, and report each rejected country-day with its reason."""
    validated = validate_frames(read_table(spark, data_dir, "unit_frames"))
    _report_rejections(validated, resolve_output_dir(spark, out_dir))
    return melt_frames(validated)


def unit_generation_filled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    filler_hours: int = 24,
) -> DataFrame:
    """Write generation per unit as sorted monthly CSV, with explicit null rows for days without usable data.

    Output is partitioned by month, and each partition is fully sorted when its files are read in name order. A rerun
    overwrites only the partitions it writes. Legacy exports used ``filler_hours=23``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    with (
        cached(
            validate_frames(read_table(spark, data_dir, "unit_frames"))
        ) as validated,
        cached(unit_rosters(spark, data_dir)) as rosters,
        cached(find_gap_units(validated, rosters)) as gaps,
        meanwhile(
            spark,
            lambda: _report_rejections(validated, out_dir),
            lambda: report(
                _compute_monthly_row_counts(validated, gaps, filler_hours),
                out_dir,
                "unit_generation_rows",
            ),
        ),
    ):
        filled = melt_frames(validated).unionByName(
            build_filler_rows(gaps, filler_hours)
        )
        table = save_table(filled, out_dir, "unit_generation_filled")
        _export_months(table, out_dir)
    return table


def unit_request_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    countries: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """List the daily requests for each country, with the state of each frame: accepted, rejected or missing.

    The initial download must specify countries and dates. Later runs default to those of the ingested frames.
    """
    frames = read_table(spark, data_dir, "unit_frames")
    frame_status = frames.groupBy(*COUNTRY_DAY_KEY).agg(
        count_distinct("frame_id").alias("attempts"),
        max_by(rejection_reason().isNull(), "frame_id").alias("accepted"),
    )

    def format_timestamp(day: Column) -> Column:
        return format_string(
            "%04d%02d%02d0000", year(day), F.month(day), dayofmonth(day)
        )

    is_accepted = col("accepted")
    return (
        _build_country_day_grid(frames, countries, first_day, last_day)
        .join(frame_status, COUNTRY_DAY_KEY, "left")
        .select(
            *COUNTRY_DAY_KEY,
            format_timestamp(col("day")).alias("period_start"),
            format_timestamp(date_add("day", 1)).alias("period_end"),
            coalesce("attempts", lit(0)).alias("attempts"),
            when(is_accepted, "accepted")
            .when(~is_accepted, "rejected")
            .otherwise("missing")
            .alias("state"),
        )
    )


def unit_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with zero or negative output per named unit, and flag observed restarts."""
    key_columns = ["country", *UNIT_KEY]
    readings = melt_frames(validate_frames(read_table(spark, data_dir, "unit_frames")))
    hour = to_epoch_hour("datetime")
    mw = col("generation_mw")
    valid_readings = readings.filter(
        mw.isNotNull() & (col("generation_unit") != UNKNOWN)
    )
    deduplicated = get_max_per_timestamp(
        valid_readings, key_columns, "datetime", "generation_mw"
    )
    with_next_hour = add_trailing_aggregates(
        deduplicated, key_columns, -hour, {"hour_after": (F.max(mw), 1, 1)}
    )
    idle_hours = with_next_hour.filter(mw <= 0).withColumn(
        "restarted", coalesce(col("hour_after") > 0, lit(False))
    )
    return find_runs(idle_hours, key_columns, hour, maxima=["restarted"]).select(
        *key_columns,
        from_epoch_hour(col("first")).alias("first_hour"),
        from_epoch_hour(col("last")).alias("last_hour"),
        col("members").alias("hours"),
        "restarted",
    )
