"""Execution hints for expression evaluation, partitioning and join strategy. None of them affects query results."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode, transform

from skerry.session import materialize

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK = 500_000
# Below this row count a separate task is not worth the overhead, even if a core is idle.
MIN_ROWS_PER_TASK = 20_000


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter on it, which could parse the same document several
    times. Generator output is never inlined.
    """
    return rows.withColumn(name, explode(array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def estimate_num_partitions(rows: DataFrame) -> int:
    """Count the rows and return a partition count that bounds the rows per task in a sort or aggregation.

    Spark sizes shuffle partitions by compressed bytes, which can assign many millions of narrow rows to one task. The
    minimum is two, because after a shuffle to a single partition Spark runs all downstream steps in one task too.
    """
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(row_count / ROWS_PER_TASK),
        min(row_count // MIN_ROWS_PER_TASK, num_cores),
        2,
    )


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a join side that grows with the data is not broadcast.

    Spark estimates sizes from compressed files, so it can mistake millions of rows for a small table.
    """
    return rows.hint("merge")


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow join side and broadcast it if it has at most ``max_rows`` rows; otherwise use a shuffle join."""
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= max_rows else prevent_broadcast(rows)
