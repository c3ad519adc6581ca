"""In-place backfill of refetched days into the saved monthly files of per-unit generation."""

import re
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    explode,
    lit,
    regexp_extract,
    size,
    substring_index,
    when,
    xxhash64,
)

from skerry.functions.instants import utc_date
from skerry.operators.execution import broadcast_if_small
from skerry.operators.reshape import union_by_name
from skerry.operators.versions import get_latest_rows
from skerry.plans.power.rosters import COUNTRY_DAY_KEY
from skerry.plans.power.units import (
    SORT_ORDER,
    melt_frames,
    month_label,
    rejection_reason,
)
from skerry.session import cached, materialize, resolve_output_dir
from skerry.sources.csv_files import CsvScan, Layout, scan_csv
from skerry.sources.csv_records import BYTE_ORDER_MARK
from skerry.sources.files import escape_glob, glob, move, paths_overlap
from skerry.sources.incremental import StagingArea
from skerry.sources.inventory import Folder
from skerry.sources.sinks import csv_writer, report, save_table
from skerry.sources.tables import read_table

# Column name to header in the saved files. This package's own monthly export uses the column names unchanged.
SAVED_HEADERS = {
    "datetime": "datetime",
    "country": "country",
    "type": "Type",
    "generation_unit": "Generation Unit",
    "generation_mw": "generation_MW",
}
HEADER_TO_COLUMN = {
    name: column
    for column, header in SAVED_HEADERS.items()
    for name in (header, column)
}
SAVED_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
SAVED_MONTHS_LAYOUT = Layout(
    "datetime TIMESTAMP, country STRING, type STRING, generation_unit STRING, generation_mw DOUBLE",
    headers={column: [header, column] for column, header in SAVED_HEADERS.items()},
    required=list(SAVED_HEADERS),
)
# Matches the yyyy-MM suffix in the name of a month's uncompressed CSV file or directory.
MONTH_NAME_PATTERN = r"(\d{4}-\d\d)(?:\.csv)?$"


class _Month(NamedTuple):
    """Storage layout of one month: its file or directory name and its CSV header."""

    label: str
    name: str
    is_file: bool
    header: tuple[str, ...]

    def like(self, label: str) -> "_Month":
        """Return a copy of this layout for the month ``label``."""
        start, end = re.search(MONTH_NAME_PATTERN, self.name).span(1)
        return self._replace(
            label=label, name=self.name[:start] + label + self.name[end:]
        )


_DEFAULT_MONTH_TEMPLATE = _Month(
    "0000-00", "month=0000-00", False, tuple(SAVED_HEADERS.values())
)


def _top_level_entry() -> Column:
    return substring_index("file", "/", 1)


def _month_from_path() -> Column:
    return regexp_extract(_top_level_entry(), MONTH_NAME_PATTERN, 1)


def _with_day(df: DataFrame) -> DataFrame:
    """Add the UTC ``day`` column and replace null strings with empty ones to match the CSV representation."""
    return df.withColumn("day", utc_date("datetime")).fillna("")


def _extract_refetched_rows(frames: DataFrame, out_dir: str) -> DataFrame:
    """Return the rows of each country-day's latest valid frame, reporting rejected frames and out-of-day rows."""
    validated = frames.withColumn("reason", rejection_reason())
    rejected = (
        validated.filter("reason IS NOT NULL")
        .select(*COUNTRY_DAY_KEY, "frame_id", "reason")
        .distinct()
    )
    report(rejected, out_dir, "rejected_refetched_frames")
    latest_frames = materialize(
        get_latest_rows(validated.filter("reason IS NULL"), COUNTRY_DAY_KEY, "frame_id")
    )
    hours = latest_frames.select(
        *COUNTRY_DAY_KEY,
        "frame_id",
        size("labels").alias("rows"),
        explode("hours.datetime").alias("datetime"),
    )
    report(
        hours.filter(~utc_date("datetime").eqNullSafe(col("day"))),
        out_dir,
        "rows_outside_their_day",
    )
    hours_in_day = F.filter("hours", lambda hour: utc_date(hour.datetime) == col("day"))
    rows = _with_day(melt_frames(latest_frames.withColumn("hours", hours_in_day)))
    return rows.withColumn("month", month_label(col("day")))


def _check_rewrite_safety(scan: CsvScan) -> DataFrame:
    """Return the scanned files, setting ``fault`` on those where a rewrite would lose data."""
    loss_reason = when(col("misfits") > 0, "broken_lines").when(
        size("further") > 0, "further_columns"
    )
    return scan.files.withColumn("fault", coalesce("fault", loss_reason))


def _changes(saved_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the saved and new row counts for each month and country-day whose row checksums differ."""
    row_hash = xxhash64(*SAVED_HEADERS).cast("DECIMAL(38, 0)")
    signed_rows = union_by_name(
        [saved_df.withColumn("sign", lit(-1)), new_df.withColumn("sign", lit(1))]
    )
    daily_diffs = signed_rows.groupBy("month", *COUNTRY_DAY_KEY).agg(
        count_if(col("sign") < 0).alias("saved_rows"),
        count_if(col("sign") > 0).alias("new_rows"),
        F.sum(row_hash * col("sign")).alias("difference"),
    )
    return materialize(daily_diffs.filter(col("difference") != 0).drop("difference"))


def _collect_month_labels(df: DataFrame) -> list[str]:
    return [label for (label,) in df.select("month").distinct().collect()]


def _plan_month_rewrites(
    scan: CsvScan, labels: Sequence[str], template: _Month
) -> list[_Month]:
    """Return the layout of each given month that is safe to rewrite. Months not yet saved use ``template``."""
    names = collect_set(_top_level_entry())
    has_fault = bool_or(col("fault").isNotNull())
    month_summary = (
        _check_rewrite_safety(scan)
        .groupBy(_month_from_path())
        .agg(
            names,
            bool_and(_top_level_entry() == col("file")),
            F.max("header"),
            has_fault,
        )
    )
    saved_months = {
        label: (
            None
            if has_fault or len(names) > 1
            else _Month(label, names[0], is_file, tuple(header))
        )
        for label, names, is_file, header, has_fault in month_summary.collect()
    }
    return [
        month
        for label in labels
        if (month := saved_months.get(label, template.like(label)))
    ]


def _write_months(df: DataFrame, months: Sequence[_Month], path: str) -> None:
    """Write months that share a header, globally sorted. Single-file months use one task; others can use many."""
    spark, (header,) = df.sparkSession, {month.header for month in months}
    df = df.filter(col("month").isin([month.label for month in months])).replace(
        "", None
    )
    is_splittable = ~col("month").isin(
        [month.label for month in months if month.is_file]
    )
    range_keys = [
        when(is_splittable, col(name)).asc_nulls_last() for name in SORT_ORDER
    ]
    sorted_df = df.repartitionByRange("month", *range_keys).sortWithinPartitions(
        "month", *map(asc_nulls_last, SORT_ORDER)
    )
    output_df = sorted_df.select(*map(HEADER_TO_COLUMN.get, header), "month").toDF(
        BYTE_ORDER_MARK + header[0], *header[1:], "month"
    )
    parts_dir = f"{path}/_parts/{months[0].label}"
    csv_writer(output_df).partitionBy("month").save(
        parts_dir, timestampFormat=SAVED_TIMESTAMP_FORMAT
    )
    for month in months:
        partition_dir = f"{parts_dir}/month={month.label}"
        if not glob(spark, escape_glob(partition_dir)):
            csv_writer(output_df.drop("month").limit(0)).save(partition_dir)
        files = glob(spark, f"{escape_glob(partition_dir)}/part-*")
        move(
            spark,
            files[0] if month.is_file and len(files) == 1 else partition_dir,
            f"{path}/{month.name}",
        )


def _upsert_months(
    folder: Folder, staging: StagingArea, new_df: DataFrame, out_dir: str
) -> DataFrame:
    """Rewrite the months changed by the new rows and return the refetched country-days that are now up to date.

    Months adjacent to a refetched day are also read, because files split on local time can hold some of its hours. Such
    a day is replaced only if both months can be rewritten; otherwise those hours would be lost or duplicated.
    """
    refetched = materialize(new_df.select(*COUNTRY_DAY_KEY).distinct())
    candidate_months = refetched.withColumn(
        "month", explode(array(*(month_label(date_add("day", n)) for n in (-1, 0, 1))))
    )
    month_files, template = (
        folder.files().filter(_month_from_path() != ""),
        _DEFAULT_MONTH_TEMPLATE,
    )
    if (
        first_file := month_files.select(_top_level_entry().alias("name"), "file")
        .orderBy("file")
        .first()
    ):
        template = template._replace(
            name=first_file.name, is_file=first_file.name == first_file.file
        )
    with scan_csv(
        folder,
        SAVED_MONTHS_LAYOUT,
        month_files.filter(
            _month_from_path().isin(_collect_month_labels(candidate_months))
        ),
    ) as scan:
        saved_df = (
            _with_day(scan.records).withColumn("month", _month_from_path()).drop("file")
        )
        upsert_keys = broadcast_if_small(refetched)
        changes = _changes(
            saved_df.join(upsert_keys, COUNTRY_DAY_KEY, "left_semi"), new_df
        )
        changed_labels = _collect_month_labels(changes)
        rewritable = {
            month.label: month
            for month in _plan_month_rewrites(scan, changed_labels, template)
        }
        is_replaceable = bool_and(col("month").isin(list(rewritable))).over(
            Window.partitionBy(*COUNTRY_DAY_KEY)
        )
        changes = changes.withColumn("replaced", is_replaceable)
        if len(rewritable) < len(changed_labels):
            upsert_keys = broadcast_if_small(
                refetched.join(
                    changes.filter("NOT replaced"), COUNTRY_DAY_KEY, "left_anti"
                )
            )
            new_df, changed_labels = new_df.join(
                upsert_keys, COUNTRY_DAY_KEY, "left_semi"
            ), _collect_month_labels(changes.filter("replaced"))
        if months := sorted(
            map(rewritable.get, changed_labels), key=lambda month: month.header
        ):
            with staging.write() as path:
                for _, month_group in groupby(months, key=lambda month: month.header):
                    _write_months(
                        saved_df.join(
                            upsert_keys, COUNTRY_DAY_KEY, "left_anti"
                        ).unionByName(new_df),
                        list(month_group),
                        path,
                    )
    report(changes, out_dir, "refetched_days")
    return upsert_keys


def backfill_unit_months(
    spark: SparkSession, months_dir: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert whole country-days from the landed ``unit_frames`` into the saved monthly CSV files and return all rows.

    A month is a file or directory whose name ends in a label such as ``2024-01``. Only changed months are rewritten,
    sorted and with their existing header. They are committed together, and the previous versions are kept in
    ``_replaced``. A month with an unreadable file or line is reported and left unchanged, as is every day that overlaps
    it. A rejected frame never deletes rows. The reports and one table of all months' rows are written to ``out_dir``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    folder = Folder(spark, months_dir)
    folder.require()
    if paths_overlap(spark, months_dir, f"{out_dir}/unit_months.parquet"):
        raise ValueError(
            f"The outputs would overlap {months_dir}; name another output folder"
        )
    staging = StagingArea(spark, months_dir, "*[0-9]-[0-9][0-9]{,.csv}")
    staging.finish()
    with cached(
        _extract_refetched_rows(read_table(spark, data_dir, "unit_frames"), out_dir)
    ) as new_df:
        refetched = _upsert_months(folder, staging, new_df, out_dir).withColumn(
            "origin", lit("refetched")
        )

    with scan_csv(folder, SAVED_MONTHS_LAYOUT) as scan:
        files = _check_rewrite_safety(scan).withColumn(
            "fault", when(_month_from_path() == "", "no_month").otherwise(col("fault"))
        )
        report(
            files.filter("fault IS NOT NULL").select("file", "size", "fault"),
            out_dir,
            "unreadable_unit_months",
        )
        save_table(scan.misfits, out_dir, "quarantine/unit_month_lines")
        rows = _with_day(scan.records.filter(_month_from_path() != "")).join(
            refetched, COUNTRY_DAY_KEY, "left"
        )
        rows = rows.select(
            *SAVED_HEADERS, coalesce("origin", lit("saved")).alias("origin")
        )
        return save_table(rows.replace("", None), out_dir, "unit_months")
