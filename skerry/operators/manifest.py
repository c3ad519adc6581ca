"""Work manifest helpers: split time ranges into request windows and find pending work items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    unix_micros,
)

from skerry.functions.instants import MICROS_PER_HOUR, add_hours
from skerry.functions.numbers import integers
from skerry.operators.execution import MAX_BROADCAST_ROWS, prevent_broadcast
from skerry.operators.key_filters import might_contain_key
from skerry.session import materialize


def _windows_between(start: Column, end: Column, hours: int) -> Column:
    if hours < 1:
        raise ValueError(f"A window must be at least one hour long, not {hours}")
    return (unix_micros(end) - unix_micros(start)) / (hours * MICROS_PER_HOUR)


def window_count(start: Column, end: Column, hours: int) -> Column:
    """Return the number of windows needed to cover ``[start, end)``, or 0 for an empty or reversed range."""
    return greatest(ceil(_windows_between(start, end, hours)), lit(0))


def window_containing(timestamp: Column, start: Column, hours: int) -> Column:
    """Return the start of the tumbling window that contains ``timestamp``, with windows aligned to ``start``."""
    return add_hours(start, floor(_windows_between(start, timestamp, hours)) * hours)


def explode_windows(
    rows: DataFrame, start: Column, end: Column, hours: int
) -> DataFrame:
    """Explode each row into one row per window in its range, adding ``window_start`` and ``window_end``.

    The last window is not clipped to ``end``.
    """
    return (
        rows.withColumn(
            "_window", explode(integers(lit(0), window_count(start, end, hours) - 1))
        )
        .withColumn("window_start", add_hours(start, col("_window") * hours))
        .withColumn("window_end", add_hours(col("window_start"), hours))
        .drop("_window")
    )


def filter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose keys are in ``wanted``, using a left semi join.

    A small key set is broadcast to avoid shuffling ``df``. For a large one, a map-side Bloom filter first drops nearly
    all non-matching rows, so the exact join shuffles little more than it returns.
    """
    wanted = materialize(wanted)
    if wanted.count() <= MAX_BROADCAST_ROWS:
        candidates, keys = df, broadcast(wanted)
    else:
        candidates = df.filter(might_contain_key(wanted))
        keys = prevent_broadcast(wanted)
    return candidates.join(keys, wanted.columns, "left_semi").select(*df.columns)


def pending(
    work_items: DataFrame, completed: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``work_items`` whose keys are not in ``completed``. Keys must be non-null.

    The anti join uses only the key columns, so a long history of completed work never causes payloads to be shuffled.
    """
    return filter_by_keys(
        work_items,
        work_items.select(*key_cols)
        .distinct()
        .join(completed.select(*key_cols).distinct(), list(key_cols), "left_anti"),
    )
