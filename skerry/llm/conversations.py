"""Group conversation turns into bounded-size blocks and compute digests across those blocks."""

import hashlib
from collections.abc import Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from skerry.llm.batches import Batches, map_batches
from skerry.operators.execution import broadcast_if_small
from skerry.operators.key_filters import might_contain_key
from skerry.operators.numbering import add_row_numbers
from skerry.session import materialize

BLOCK_TURNS = 512
DIGESTS_PER_BATCH = 2**13


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, replacing a null role or text with an empty string."""
    return turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )


def group_turns_into_blocks(
    turns: DataFrame, turns_per_block: int = BLOCK_TURNS
) -> DataFrame:
    """Group each conversation into ``n_blocks`` rows, each with a zero-based ``block`` index and a ``turns`` array.

    An array holds up to ``turns_per_block`` structs of all columns except ``conv_id``. Turns are sorted by those
    columns in order, nulls first, and duplicate rows are kept. Multi-block conversations are ranked with a
    range-partitioned sort, so no task has to hold an entire one.
    """
    if turns_per_block < 1:
        raise ValueError("A block must hold at least one turn")
    turn_columns = [name for name in turns.columns if name != "conv_id"]

    def collect_blocks(df: DataFrame, block: Column, n_blocks: Column) -> DataFrame:
        grouped = df.groupBy(
            "conv_id",
            block.cast("long").alias("block"),
            n_blocks.cast("long").alias("n_blocks"),
        )
        return grouped.agg(
            sort_array(collect_list(struct(*turn_columns))).alias("turns")
        )

    long_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > turns_per_block)
        .drop("count")
    )
    if long_ids.isEmpty():
        return collect_blocks(turns, lit(0), lit(1))
    is_long = might_contain_key(long_ids)
    ranked = add_row_numbers(
        turns.where(is_long), ["conv_id", *turn_columns], "_rank"
    ).withColumn("_key", struct("conv_id"))
    rank_ranges = ranked.groupBy("_key").agg(
        F.min("_rank").alias("_first"), count("*").alias("_turns")
    )
    block = floor((col("_rank") - col("_first")) / turns_per_block)
    n_blocks = ceil(col("_turns") / turns_per_block)
    long_blocks = collect_blocks(
        ranked.join(broadcast_if_small(rank_ranges), "_key"), block, n_blocks
    )
    return collect_blocks(turns.where(~is_long), lit(0), lit(1)).union(long_blocks)


def _stream_digests(
    batches: Batches, texts: int, separator: str, schema: pa.Schema
) -> Batches:
    def digest_group(key: object, group) -> dict:
        hashers, totals = [hashlib.sha256() for _ in range(texts)], [0] * (
            len(schema) - 1 - texts
        )
        for i, (_, is_hashed, *values) in enumerate(group):
            if is_hashed:
                return dict(zip(schema.names, [key, *values], strict=True))
            for hasher, text in zip(hashers, values):
                hasher.update((separator + text if i else text).encode())
            totals = [
                total + value
                for total, value in zip(totals, values[texts:], strict=True)
            ]
        return dict(
            zip(
                schema.names,
                [key, *(hasher.hexdigest() for hasher in hashers), *totals],
                strict=True,
            )
        )

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    digests = (digest_group(key, group) for key, group in groupby(rows, itemgetter(0)))
    while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def compute_ordered_digests(
    df: DataFrame,
    key_column: str,
    order_column: str,
    texts: Sequence[str],
    sum_columns: Sequence[str] = (),
    separator: str = "",
    alone: Column | None = None,
) -> DataFrame:
    """Compute, per key, the hex SHA-256 of each ``texts`` column concatenated in order, and sum the ``sum_columns``.

    Partial SHA-256 digests cannot be merged, so all rows of a key stream through one task, a batch at a time.
    ``alone`` flags rows known to be the only one for their key. These are hashed map-side to avoid shuffling their text.
    """
    alone = lit(False) if alone is None else alone
    texts_or_digests = (
        when(alone, sha2(name, 256)).otherwise(col(name)).alias(name) for name in texts
    )
    rows = df.select(
        key_column,
        order_column,
        alone.alias("_hashed"),
        *texts_or_digests,
        *sum_columns,
    )
    rows = (
        rows.repartition(key_column)
        .sortWithinPartitions(key_column, order_column)
        .drop(order_column)
    )
    schema = rows.drop("_hashed").schema.toNullable()
    digest_partition = partial(
        _stream_digests,
        texts=len(texts),
        separator=separator,
        schema=to_arrow_schema(schema),
    )
    return map_batches(rows, digest_partition, schema.toDDL())
