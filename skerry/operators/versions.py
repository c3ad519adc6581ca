"""Deduplication of repeated and versioned records to one row per key.

All operators reduce map-side, so even a key with a billion duplicates is sent to its reducer only once per map
task.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from skerry.functions.instants import MICROS_PER_MINUTE


def get_latest_values(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    value_cols: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the highest version per key and its ``value_cols``, including nulls, plus any extra aggregates.

    Rows with the same key and version must be duplicates. With numeric values this is a hash aggregation with no sort.
    """
    latest_values = [max_by(column, version_col).alias(column) for column in value_cols]
    return df.groupBy(*keys).agg(
        F.max(version_col).alias(version_col), *latest_values, *extra_aggs
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[Column | str], *order_by: str
) -> DataFrame:
    """Return the full row with the highest ``order_by`` values for each key. Suited to wide and nested rows."""
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def aggregate_per_timestamp(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, Callable[[Column], Column]],
    pack: int,
    minutes: int = 60,
) -> DataFrame:
    """Aggregate by the keys and non-null ``time_col``, with a much smaller shuffle than a plain groupBy.

    Most timestamps occur only once, so a plain groupBy gains little from partial aggregation. Here up to ``pack``
    timestamps spaced ``minutes`` apart are shuffled as one row, with an aggregate for each; ``pack`` is at most 32.
    They are also adjacent in the output, which helps partial aggregation in a later daily or monthly groupBy. Each
    function in ``aggregates`` receives the condition that selects one timestamp's rows, and must ignore all others.
    """
    epoch_micros = unix_micros(time_col)
    step_micros = lit(minutes * MICROS_PER_MINUTE).cast("bigint")
    slot = col("_slot")
    slot_conditions = [slot == index for index in range(pack)]
    packed_df = (
        df.filter(col(time_col).isNotNull())
        .withColumn(
            "_slot", pmod(floor(epoch_micros / step_micros), lit(pack)).cast("int")
        )
        .groupBy(*keys, (epoch_micros - slot * step_micros).alias("_first"))
        .agg(
            bit_or(expr("shiftleft(1, _slot)")).alias("_present"),
            *[
                array(*map(aggregate, slot_conditions)).alias(name)
                for name, aggregate in aggregates.items()
            ],
        )
    )
    timestamp = timestamp_micros(col("_first") + slot * step_micros)
    return (
        packed_df.withColumn("_slot", explode(sequence(lit(0), lit(pack - 1))))
        .filter(bit_get("_present", slot) == 1)
        .select(
            *keys,
            timestamp.alias(time_col),
            *[col(name)[slot].alias(name) for name in aggregates],
        )
    )


def get_max_per_timestamp(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, minutes: int = 60
) -> DataFrame:
    """Return the maximum ``value_col`` per key and timestamp, for series usually sampled ``minutes`` apart."""
    value = col(value_col)
    return aggregate_per_timestamp(
        df,
        keys,
        time_col,
        {value_col: lambda condition: F.max(when(condition, value))},
        12,
        minutes,
    )


def get_latest_per_timestamp(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the ``value_cols`` of the highest version per key and timestamp, for series that are usually hourly."""

    def latest_value(column: str, condition: Column) -> Column:
        return max_by(column, when(condition, col(version_col)))

    return aggregate_per_timestamp(
        df,
        keys,
        time_col,
        {column: partial(latest_value, column) for column in value_cols},
        pack=6,
    )
