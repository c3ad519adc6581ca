"""Consecutive row numbers without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from skerry.operators.execution import broadcast_if_small
from skerry.session import materialize

# monotonically_increasing_id stores the position within the partition in its lower 33 bits.
POSITION_BITS = 33


def position_in_partition() -> Column:
    """Return a row's zero-based position within its partition."""
    return monotonically_increasing_id() % 2**POSITION_BITS


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by the ``order_by`` columns, which must form a unique key.

    The rows are range-partitioned, sorted and materialized, so a task retry cannot renumber them. Only one count per
    partition is collected, to convert positions within partitions into global row numbers.
    """
    position_cols = {
        "_partition": spark_partition_id(),
        output_col: position_in_partition(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    row_counts = dict(sorted_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    return sorted_df.withColumn(
        output_col, get(lit(list(offsets)), "_partition") + col(output_col)
    ).drop("_partition")


def line_position_columns() -> dict[str, Column]:
    """Return the columns that locate a scanned row: file ``uri``, ``split`` offset and sequence number ``place``."""
    return {
        "uri": col("_metadata.file_path"),
        "split": col("_metadata.file_block_start"),
        "place": position_in_partition(),
    }


def number_lines_by_position(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based line numbers, ordered by file name and position, to rows that have the ``line_position_columns``.

    A first pass counts the rows in each split, so the rows themselves are neither shuffled nor sorted.
    """
    split_keys = ["uri", "split"]
    split_stats = df.groupBy(*split_keys).agg(
        F.min("place").alias("first"), count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy(*split_keys)) - col("rows")
    offsets = broadcast_if_small(
        split_stats.select(
            *split_keys, (preceding_rows - col("first") + 1).alias("_shift")
        )
    )
    return (
        df.join(offsets, split_keys)
        .withColumn(output_col, col("place") + col("_shift"))
        .drop("_shift")
    )


def number_lines(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a file scan from 1, by file name and position, regardless of how the files were split."""
    positioned_df = scan_df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in line_position_columns().items())
    )
    return number_lines_by_position(positioned_df, output_col).select(
        output_col, "row.*"
    )
