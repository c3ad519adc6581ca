"""Import of daily wide-format CSV files of per-unit generation into ``unit_frames``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    get,
    greatest,
    isnull,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from skerry.functions.instants import parse_instant
from skerry.functions.numbers import DECIMAL_PATTERN, integers, parse_integer
from skerry.functions.periods import parse_date
from skerry.functions.text import non_empty
from skerry.operators.execution import evaluate_once, prevent_broadcast
from skerry.operators.manifest import filter_by_keys
from skerry.operators.reshape import union_by_name
from skerry.session import cached, materialize, resolve_output_dir
from skerry.sources.documents import split_csv_document
from skerry.sources.inventory import Folder, extract_partition_value
from skerry.sources.landing import append_new_rows, read_landed_table
from skerry.sources.sinks import report

# The first field of a header line is empty or has this name. In data lines it is the timestamp, which may also be empty.
TIME_HEADER = "datetime"
# Strings that represent a missing value.
MISSING_CELLS = ("", "nan", "n/a")


def _frame_key_columns() -> dict[str, Column]:
    frame_id, country, day = (
        extract_partition_value("file", key) for key in ("frame_id", "country", "day")
    )
    return {
        "frame_id": parse_integer(frame_id),
        "country": country,
        "day": parse_date(day),
    }


def _value_cells(line: Column) -> Column:
    return F.slice(line, 2, size(line))


def _is_header(line: Column, number: Column) -> Column:
    has_label = exists(
        _value_cells(line),
        lambda cell: ~cell.rlike(DECIMAL_PATTERN) & ~lower(cell).isin(*MISSING_CELLS),
    )
    return (line[0] == TIME_HEADER) | ((line[0] == "") & ((number == 0) | has_label))


def _is_ambiguous_line(lines: Column, header: Column) -> Column:
    """Return whether a line with no timestamp could be either a header level or a data row."""
    unnamed_levels = F.filter(
        header, lambda line, number: (number > 0) & (line[0] == "")
    )
    has_number = exists(
        unnamed_levels,
        lambda line: exists(line, lambda cell: cell.rlike(DECIMAL_PATTERN)),
    )
    is_last_level_unnamed = get(lines, size(header) - 1)[0] == ""
    return has_number | (is_last_level_unnamed & (get(lines, size(header))[0] == ""))


def _read_frames(files: DataFrame, header_lines: int | None) -> DataFrame:
    """Parse each file into a frame, setting ``fault`` if the file is invalid."""
    lines = col("lines")
    files = evaluate_once(files, "lines", split_csv_document(col("text")))
    inferred_depth = (
        array_position(array_append(transform(lines, _is_header), False), False) - 1
    )
    header_depth = (
        inferred_depth.cast("int") if header_lines is None else lit(header_lines)
    )
    files = evaluate_once(files, "header", F.slice(lines, 1, header_depth))
    num_columns = array_size(get(lines, 0))

    def get_column_labels(column_index: Column) -> Column:
        return transform("header", lambda line: get(line, column_index))

    def parse_hourly_row(line: Column) -> Column:
        return struct(
            parse_instant(line[0]).alias("datetime"),
            transform(_value_cells(line), non_empty).alias("cells"),
        )

    fault = (
        when(size("header") < (header_lines or 1), "no_header")
        .when(exists(lines, lambda line: size(line) != num_columns), "ragged")
        .when(
            lit(header_lines is None) & _is_ambiguous_line(lines, col("header")),
            "doubtful_header",
        )
    )
    labels = transform(integers(lit(1), num_columns - 1), get_column_labels)
    hours = transform(F.slice(lines, size("header") + 1, size(lines)), parse_hourly_row)
    return files.select(
        "file", fault.alias("fault"), labels.alias("labels"), hours.alias("hours")
    ).withColumns(_frame_key_columns())


def import_unit_frames(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    *,
    header_lines: int | None = None
) -> DataFrame:
    """Append wide CSV files to ``unit_frames`` and return that table. Files of already imported frames are not read.

    Files are partitioned by ``frame_id=``, ``country=`` and ``day=``. Each has one header line per label level followed
    by one line per hour, with any number of columns. A file is reported and retried on the next run if its path lacks a
    partition key, or if it is empty, has no header or has inconsistent column counts. The same applies if a line with
    no timestamp could be either header or data; set ``header_lines`` to resolve this. If a frame has several valid
    files, the last by name is imported.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    folder = Folder(spark, source_dir, list_once=True)
    is_key_missing = greatest(*map(isnull, _frame_key_columns()))
    existing_ids = read_landed_table(spark, out_dir, "unit_frames").select("frame_id")
    files = materialize(
        folder.names()
        .withColumns(_frame_key_columns())
        .join(existing_ids, "frame_id", "left_anti")
    )
    with cached(
        _read_frames(folder.contents(files.filter(~is_key_missing)), header_lines)
    ) as frames:
        last_file = F.max("file").over(Window.partitionBy("frame_id", "fault"))
        fault = coalesce("fault", when(col("file") != last_file, "repeated_frame"))
        file_status = materialize(frames.select("file", fault.alias("fault")))
        unread_files = files.join(prevent_broadcast(file_status), "file", "left_anti")
        faults = union_by_name(
            [
                unread_files.select(
                    "file",
                    when(is_key_missing, "path").otherwise("empty").alias("fault"),
                ),
                file_status,
            ]
        )
        report(faults.filter("fault IS NOT NULL"), out_dir, "unreadable_frames")
        valid_frames = filter_by_keys(
            frames, file_status.filter("fault IS NULL").select("file")
        )
        return append_new_rows(valid_frames, out_dir, "unit_frames", ["frame_id"])
