"""Incrementally read append-only text, stored as a single file or as numbered part files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    least,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skerry.operators.execution import broadcast_if_small, prevent_broadcast
from skerry.operators.key_filters import might_contain_key
from skerry.session import cached, materialize
from skerry.sources.csv_records import ends_with_newline, strip_carriage_return
from skerry.sources.inventory import Folder

# Per-file checkpoint: the line count, byte count and checksum ingested so far, the line count of preceding files, and
# the file size if it was fully ingested.
PROGRESS_SCHEMA = "file STRING, lines BIGINT, bytes BIGINT, checksum BIGINT, lines_before BIGINT, whole_size BIGINT"
# A checksum sums this many bits of each line's hash, which allows 2**39 lines per file without overflow.
CHECKSUM_BITS = 24
# Columns that parsed lines retain for checksum validation, so the raw text and file name can be dropped.
CHECK_COLUMNS = ("piece", "line_hash")


class IncrementalBatch(NamedTuple):
    """The newly parsed ``lines`` and the updated ``progress`` of their files."""

    lines: DataFrame
    progress: DataFrame


def _natural_sort_key(name: str) -> Column:
    """Build a sort key that orders ``part-9`` before ``part-10``."""
    return regexp_replace(
        regexp_replace(name, r"\d+", "0" * 20 + "$0"), r"0*(\d{20})(?!\d)", "$1"
    )


def _raise_if_any(
    files_df: DataFrame, condition: Column, folder: Folder, message: str
) -> None:
    if invalid_row := files_df.filter(condition).first():
        raise ValueError(f"{invalid_row.file} of {folder.path} {message}")


def _line_hash(line: Column) -> Column:
    return shiftrightunsigned(xxhash64(line), 64 - CHECKSUM_BITS)


def _aggregate_split_stats(lines: DataFrame) -> DataFrame:
    line_bytes = octet_length("text") + 1
    line_hash = _line_hash(strip_carriage_return(col("text")))
    return lines.groupBy("uri", "size", "split").agg(
        F.min("place").alias("first"),
        count("*").alias("lines"),
        F.sum(line_bytes).alias("bytes"),
        F.sum(line_hash).alias("hashes"),
        max_by(line_bytes, "place").alias("last_bytes"),
        max_by(line_hash, "place").alias("last_hash"),
    )


def _compute_file_progress(
    listing_df: DataFrame, split_stats_df: DataFrame
) -> DataFrame:
    """Return each file's previous checkpoint (``taken``) and its progress once all complete lines are ingested."""
    file_window = Window.orderBy(_natural_sort_key("file"), "file")
    file_stats_df = split_stats_df.groupBy("uri", "size").agg(
        F.sum("lines").alias("found"),
        F.sum("bytes").alias("found_bytes"),
        F.sum("hashes").alias("hashes"),
        *(max_by(name, "split").alias(name) for name in ("last_bytes", "last_hash")),
    )
    is_complete = (
        ends_with_newline(col("found_bytes"))
        | lead("file").over(file_window).isNotNull()
    )
    partial_line_count = (~col("finished")).cast("int")
    progress_columns = {
        "piece": row_number().over(file_window),
        "lines": coalesce(col("found") - partial_line_count, "taken.lines", lit(0)),
        "bytes": least(
            "size", col("found_bytes") - partial_line_count * col("last_bytes")
        ),
        "checksum": col("hashes") - partial_line_count * col("last_hash"),
        "whole_size": when(col("finished"), col("size")),
    }
    files_df = (
        listing_df.filter("uri IS NOT NULL")
        .drop("size")
        .join(file_stats_df, "uri", "left")
        .withColumn("finished", is_complete)
    )
    lines_before = F.sum("lines").over(file_window) - col("lines")
    return materialize(
        files_df.withColumns(progress_columns).withColumn("lines_before", lines_before)
    )


def _validate_append_only(files_df: DataFrame, new: DataFrame, folder: Folder) -> None:
    """Check that each file's checksum grew by exactly that of its new lines, avoiding a separate pass over old ones."""
    checksum_deltas_df = files_df.select(
        "file", "piece", (col("checksum") - col("taken.checksum")).alias("gain")
    ).dropna()
    if not checksum_deltas_df.isEmpty():
        new_checksums_df = new.groupBy("piece").agg(F.sum("line_hash").alias("added"))
        message = "no longer begins with the lines that were imported"
        _raise_if_any(
            checksum_deltas_df.join(new_checksums_df, "piece", "left"),
            col("gain") != zeroifnull("added"),
            folder,
            message,
        )


@contextmanager
def new_lines(
    folder: Folder, progress: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> Iterator[IncrementalBatch]:
    """Parse the lines appended since each file's ``progress`` checkpoint, and cache them while they are written out.

    ``parse`` receives each ``line`` with its ``file`` and its 1-based ``position`` across all files. It must preserve
    every row and the ``CHECK_COLUMNS``.

    Files are processed in natural sort order. A fully ingested file is not reopened unless its size changes. The last
    line of the last file is deferred until it ends with a newline. Raises ``ValueError`` if previously ingested lines
    were removed, shifted or modified, as happens when a download restarts its file.
    """
    listing_df = folder.files().join(
        progress.select("file", struct("*").alias("taken")), "file", "full"
    )
    truncated_message = "is shorter than what was imported from it"
    _raise_if_any(
        listing_df,
        coalesce("size", lit(0)) < col("taken.bytes"),
        folder,
        truncated_message,
    )
    pending_files_df = listing_df.filter(
        col("uri").isNotNull() & ~col("size").eqNullSafe(col("taken.whole_size"))
    ).select("uri")
    lines_df = folder.lines(where=might_contain_key(pending_files_df))
    split_stats_df = materialize(
        _aggregate_split_stats(lines_df).join(
            prevent_broadcast(pending_files_df), "uri"
        )
    )
    files_df = _compute_file_progress(listing_df, split_stats_df)
    _raise_if_any(
        files_df, col("lines") < col("taken.lines"), folder, truncated_message
    )
    is_shifted = (col("taken.lines") > 0) & (
        col("lines_before") != col("taken.lines_before")
    )
    _raise_if_any(
        files_df,
        is_shifted,
        folder,
        "was imported before the pieces ahead of it were complete",
    )

    split_offset = (
        F.sum("lines").over(Window.partitionBy("uri").orderBy("split"))
        - col("lines")
        - col("first")
        + 1
    )
    line_ranges_df = files_df.select(
        "uri",
        "file",
        "piece",
        "lines",
        "lines_before",
        zeroifnull("taken.lines").alias("done"),
    )
    offsets_df = split_stats_df.select(
        "uri", "split", split_offset.alias("shift")
    ).join(line_ranges_df, "uri")
    line_number = col("place") + col("shift")
    new_lines_df = lines_df.drop("file").join(
        broadcast_if_small(offsets_df), ["uri", "split"]
    )
    new_lines_df = new_lines_df.filter(
        (line_number > col("done")) & (line_number <= col("lines"))
    )
    updated_files_df = files_df.filter(
        col("found").isNotNull() & ~col("lines").eqNullSafe(col("taken.lines"))
    )
    position = col("lines_before") + line_number
    line = strip_carriage_return(col("text"))
    new_lines_df = new_lines_df.select(
        "file", "piece", position.alias("position"), line.alias("line")
    )
    with cached(
        parse(new_lines_df.withColumn("line_hash", _line_hash(col("line"))))
    ) as parsed_df:
        _validate_append_only(files_df, parsed_df, folder)
        yield IncrementalBatch(
            parsed_df,
            updated_files_df.select(
                "file", "lines", "bytes", "checksum", "lines_before", "whole_size"
            ),
        )
