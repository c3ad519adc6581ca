"""Order-dependent operators that process many time series at once.

A series is the set of rows with the same ``keys``, which must not be null. Its rows have distinct integer positions,
such as hour or quarter numbers. No operator processes a whole series in one task: each partitions it into blocks of
consecutive positions, and combines only one or two summary rows per block to handle block boundaries.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from skerry.operators.execution import broadcast_if_small
from skerry.operators.reshape import union_by_name
from skerry.session import materialize

BLOCK_SIZE = 4_096


def _block_index(position: Column, block: int) -> Column:
    return floor(position / block)


def _last_non_null_before(
    value: Column | str, partition_by: Sequence[str], order_by: str
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(preceding_window)


def add_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    columns: Sequence[str],
    output_col: str,
    among: Column | None = None,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a struct ``output_col`` with the ``columns`` of the nearest preceding row, with unbounded lookback.

    Only rows that satisfy the ``among`` condition can be matched. Negate the position to look ahead.
    """
    is_eligible = lit(True) if among is None else among
    block_keys = [*keys, "_block"]
    # The join below would add this filter to one side only; applying it to both lets them reuse a single shuffle.
    for key in keys:
        df = df.filter(col(key).isNotNull())
    partitioned_df = (
        df.withColumn("_position", position)
        .withColumn("_block", _block_index(col("_position"), block))
        .repartition(*block_keys)
    )
    eligible_position = when(is_eligible, col("_position"))
    last_in_block = when(
        bool_or(is_eligible),
        struct(
            *[max_by(column, eligible_position).alias(column) for column in columns]
        ),
    )
    carryover_df = (
        partitioned_df.groupBy(*block_keys)
        .agg(last_in_block.alias("_tail"))
        .select(
            *block_keys,
            _last_non_null_before("_tail", keys, "_block").alias("_inherited"),
        )
    )
    return (
        partitioned_df.withColumn(
            output_col,
            _last_non_null_before(
                when(is_eligible, struct(*columns)), block_keys, "_position"
            ),
        )
        .join(carryover_df, block_keys, "left")
        .select(*df.columns, coalesce(output_col, "_inherited").alias(output_col))
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Join each left row to the latest right row at or before its position, filling in nulls if there is none.

    Each right row is replicated to every block up to the next right row, which makes this an equi-join. Left rows past
    the last of those blocks are clamped to it. If the right side is small, the left side is not shuffled at all.
    """
    value_cols = [
        column for column in right.columns if column not in (*keys, position_col)
    ]
    position = col(position_col)
    valid_from = col("_since")
    valid_to = col("_next._since") - 1
    changes = materialize(right.withColumnRenamed(position_col, "_since"))
    intervals = add_previous_row(
        changes, keys, -valid_from, ["_since"], "_next", block=block
    )
    block_indices = sequence(
        _block_index(valid_from, block),
        _block_index(coalesce(valid_to, valid_from), block),
    )
    right_by_block = broadcast_if_small(
        intervals.withColumn("_block", explode(block_indices))
    )
    last_blocks = right_by_block.filter(valid_to.isNull()).select(
        *keys, col("_block").alias("_final")
    )
    left_by_block = left.join(last_blocks, list(keys), "left").withColumn(
        "_block", least(_block_index(position, block), "_final")
    )
    key_conditions = [
        col(f"probe.{name}") == col(f"piece.{name}") for name in (*keys, "_block")
    ]
    return (
        left_by_block.alias("probe")
        .join(
            right_by_block.alias("piece"),
            [
                *key_conditions,
                position.between(valid_from, coalesce(valid_to, position)),
            ],
            "left",
        )
        .select(*[f"probe.{name}" for name in left.columns], *value_cols)
    )


def interpolate(
    observations: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row for every position in each series' span, filling gaps by linear interpolation.

    ``spans`` holds the keys and the ``first`` and ``last`` position; ``observations`` holds values inside those spans.
    The ``source`` column records each value's origin: ``measured``, ``interpolated`` between two observations,
    ``carried`` (forward-filled) after the last one, or ``missing`` (null) before the first.
    """
    position = col(position_col)
    value = col(value_col)
    knots = union_by_name(
        [
            observations.filter(value.isNotNull()).select(
                *keys, position_col, value.cast("double").alias(value_col)
            ),
            spans.select(
                *keys,
                explode(array(col("first") - 1, col("last") + 1)).alias(position_col),
            ),
        ]
    )
    segments = add_previous_row(
        knots, keys, position, [position_col, value_col], "_from", block=block
    )
    prev_position = col("_from")[position_col]
    prev_value = col("_from")[value_col]
    end = when(value.isNull(), position - 1).otherwise(position)

    # Explode in two stages to bound the array size for long gaps.
    chunks = segments.withColumn(
        "_chunk",
        explode(
            when(prev_position < end, sequence(prev_position + 1, end, lit(block)))
        ),
    )
    exploded_df = chunks.withColumn(
        "_step", explode(sequence("_chunk", least(col("_chunk") + block - 1, end)))
    )
    output_position = col("_step")
    interpolated_value = prev_value + (value - prev_value) * (
        output_position - prev_position
    ) / (position - prev_position)
    source = (
        when(output_position == position, "measured")
        .when(prev_value.isNull(), "missing")
        .when(value.isNull(), "carried")
        .otherwise("interpolated")
    )
    filled_value = when(output_position == position, value).otherwise(
        coalesce(interpolated_value, prev_value)
    )
    return exploded_df.select(
        *keys,
        output_position.alias(position_col),
        filled_value.alias(value_col),
        source.alias("source"),
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    max_step: int = 1,
    min_members: int = 1,
    constant: Sequence[str] = (),
    maxima: Sequence[str] = (),
    block: int = BLOCK_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Find maximal runs of rows at most ``max_step`` positions apart with equal ``constant`` columns (gaps and islands).

    Returns the keys, the ``first`` and ``last`` position, the row count ``members``, the constant columns, and the
    maximum of each column in ``maxima``. ``tasks`` sets the partition count for the sort; by default Spark chooses it.
    """
    first = col("first")
    last = col("last")
    block_keys = [*keys, "_block"]
    window = Window.partitionBy(*block_keys).orderBy(first)
    value_changes = (~col(name).eqNullSafe(lag(name).over(window)) for name in constant)
    is_boundary = reduce(or_, value_changes, first - lag(last).over(window) > max_step)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_run_start = col("_opens")

    def merge_segments(segments: DataFrame) -> DataFrame:
        """Merge segments into runs by keeping the last of each. A groupBy would hold nearly one entry per row."""
        run_cols = {
            "_first": F.max(when(is_run_start, first)).over(running_window),
            "_before": F.max(when(is_run_start, col("_total") - col("members"))).over(
                running_window
            ),
            "_closes": lead(is_run_start, default=True).over(window),
        }
        return (
            segments.withColumns(
                {
                    "_opens": ~is_boundary.eqNullSafe(False),
                    "_total": F.sum("members").over(running_window),
                }
            )
            .withColumns(run_cols)
            .withColumns(
                {
                    name: F.max(struct("_first", name)).over(running_window)[name]
                    for name in maxima
                }
            )
            .filter("_closes")
            .withColumns(
                {"first": col("_first"), "members": col("_total") - col("_before")}
            )
            .select(*block_keys, first, last, "members", *constant, *maxima)
        )

    segment_cols = {
        "_block": _block_index(position, block),
        "first": position,
        "last": position,
        "members": lit(1),
    }
    segments = df.withColumns(segment_cols)
    segments = merge_segments(
        segments.repartition(tasks, *block_keys) if tasks else segments
    )

    # Only segments within max_step of a block edge can span blocks. Merge those per series; the rest stay separate.
    is_interior = _block_index(first - max_step, block) == _block_index(
        last + max_step, block
    )
    has_min_members = col("members") >= min_members
    segments = segments.filter(has_min_members | ~is_interior).withColumn(
        "_block", when(is_interior, first)
    )
    return merge_segments(segments).filter(has_min_members).drop("_block")


def _replicate_to_blocks(
    df: DataFrame, position: Column, max_offset: int, block: int
) -> DataFrame:
    block_indices = sequence(
        _block_index(position, block), _block_index(position + max_offset, block)
    )
    return df.withColumn("_block", explode(block_indices))


def add_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    frames: Mapping[str, tuple[Column, int, int]],
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Add aggregates over trailing window frames to each row. Negate the position to look ahead.

    ``frames`` maps each output column to its aggregate and the minimum and maximum lag that its frame covers.
    """
    lookback = max(max_lag for _, _, max_lag in frames.values())
    window = Window.partitionBy(*keys, "_block").orderBy("_position")
    aggregate_cols = [
        aggregate.over(window.rangeBetween(-max_lag, -min_lag)).alias(name)
        for name, (aggregate, min_lag, max_lag) in frames.items()
    ]
    return (
        _replicate_to_blocks(
            df.withColumn("_position", position), col("_position"), lookback, block
        )
        .select("*", *aggregate_cols)
        .filter(col("_block") == _block_index(col("_position"), block))
        .drop("_position", "_block")
    )


def aggregate_rolling_windows(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    width: int,
    *aggregates: Column,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Aggregate every non-empty window of ``width`` consecutive positions; ``last`` is the window's end position.

    Rows are shuffled once per block that their windows overlap, and exploded into windows only after the shuffle.
    """
    block_start = col("_block") * block
    window_ends = sequence(
        greatest(position, block_start),
        least(position + width, block_start + block) - 1,
    )
    return (
        _replicate_to_blocks(df, position, width - 1, block)
        .repartition(*keys, "_block")
        .withColumn("last", explode(window_ends))
        .groupBy(*keys, "_block", "last")
        .agg(*aggregates)
        .drop("_block")
    )
