"""Harmonic bin packing of documents into training sequences.

A piece of ``length`` tokens belongs to size class ``k = capacity // length``, and a sequence of class ``k`` holds
exactly ``k`` pieces. A piece's rank within its class therefore determines its sequence, so each partition needs only
per-class counts from the others to assign its pieces. See Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    raise_error,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from skerry.llm.batches import Batches, map_text_chunks
from skerry.llm.corpus import array_literal, text_or_empty
from skerry.llm.tokens import load_encoder
from skerry.operators.execution import broadcast_if_small
from skerry.operators.numbering import position_in_partition
from skerry.session import materialize

CAPACITY = 4096
ID_TYPE = np.dtype("<u4")
# Tokenization uses about ten times as much memory as the input text.
CHUNK_BYTES = 3 * 2**20


def cuts(n_tokens: int, capacity: int, max_slack: float) -> Iterator[tuple[int, int]]:
    """Yield the start offset and length of each piece of a document.

    The remaining tokens stay in one piece if a sequence of pieces that size would waste at most ``max_slack`` of its
    capacity. Otherwise, the largest piece that exactly fills a size class's slot is split off.
    """
    start = 0
    while remaining := n_tokens - start:
        size_class = capacity // remaining
        length = (
            remaining
            if size_class * remaining >= (1 - max_slack) * capacity
            else capacity // (size_class + 1)
        )
        yield start, length
        start += length


def _chunk_batch(
    batch: pa.RecordBatch,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    max_slack: float,
) -> Batches:
    pieces, piece_bytes = [], []
    for row_index, encoded in enumerate(
        load_encoder(tokenizer_file).encode(batch["text"])
    ):
        ids = np.append(encoded.values.to_numpy(), end_id).astype(ID_TYPE)
        for start, length in cuts(len(ids), capacity, max_slack):
            pieces.append((row_index, start, length, len(ids)))
            piece_bytes.append(ids[start : start + length].tobytes())
    row_indices, starts, lengths, doc_tokens = np.array(pieces).T
    columns = {
        "start": starts,
        "length": lengths,
        "ids": pa.array(piece_bytes),
        "doc_tokens": doc_tokens,
    }
    yield pa.record_batch({"doc_id": batch["doc_id"].take(row_indices), **columns})


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_slack: float = 0.05,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids into pieces sized for harmonic packing.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian uint32 values) and ``doc_tokens``. A larger
    ``max_slack`` means fewer splits and more padding. Null or empty text yields only ``end_id``. Input rows are not
    deduplicated, so duplicate rows produce duplicate pieces.
    """
    if capacity < 1 or not 0 <= max_slack < 1:
        raise ValueError(
            "capacity must be positive, and max_slack at least 0 and below 1"
        )
    chunk_fn = partial(
        _chunk_batch,
        tokenizer_file=tokenizer_file,
        end_id=end_id,
        capacity=capacity,
        max_slack=max_slack,
    )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT"
    return map_text_chunks(texts, chunk_fn, schema, CHUNK_BYTES)


def _plan_size_classes(sizes: dict[int, int], capacity: int) -> list[dict[str, int]]:
    """Assign ids to each size class's full sequences and pack the leftover pieces using first-fit decreasing."""
    plans, n_sequences = [], 0
    for k, n_pieces in sorted(sizes.items()):
        plans.append(
            {
                "k": k,
                "first": n_sequences,
                "full": n_pieces // k,
                "left": n_pieces % k * (capacity // k),
            }
        )
        n_sequences += n_pieces // k
    free_capacity = [capacity] * len(plans)
    for plan in sorted(plans, key=lambda plan: -plan["left"]):
        bin_index = next(
            i for i, available in enumerate(free_capacity) if available >= plan["left"]
        )
        free_capacity[bin_index] -= plan["left"]
        plan["mixed"] = n_sequences + bin_index
    return plans


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    The job fails if any ``length`` is not between 1 and ``capacity``. All input columns are passed through, except that
    existing ``sequence_id`` and ``offset`` columns are overwritten. Ranks are materialized before use so that task
    retries cannot change them.
    """
    length = col("piece.length")
    k = when(length.between(1, capacity), floor(capacity / length)).otherwise(
        raise_error(lit(f"A piece must have 1 to {capacity} ids"))
    )
    classified = (
        pieces.select(struct("*").alias("piece"))
        .withColumn("k", k)
        .sortWithinPartitions("k")
    )
    ranked = materialize(
        classified.withColumns(
            {"worker": spark_partition_id(), "row": position_in_partition()}
        )
    )
    partition_stats = materialize(
        ranked.groupBy("k", "worker").agg(
            F.min("row").alias("first_row"), count("*").alias("n")
        )
    )

    plans = _plan_size_classes(
        dict(partition_stats.groupBy("k").sum("n").collect()), capacity
    )
    plans = array_literal(
        plans, "ARRAY<STRUCT<k: BIGINT, first: BIGINT, full: BIGINT, mixed: BIGINT>>"
    )
    preceding_count = F.sum("n").over(Window.partitionBy("k").orderBy("worker")) - col(
        "n"
    )
    plan = F.filter(plans, lambda plan: plan.k == col("k"))[0]
    partition_stats = partition_stats.select(
        "k",
        "worker",
        (preceding_count - col("first_row")).alias("shift"),
        plan.alias("plan"),
    )

    rank = col("row") + col("shift")
    sequence_index = call_function("div", rank, col("k"))
    sequence_id = when(
        sequence_index < col("plan.full"), col("plan.first") + sequence_index
    ).otherwise(col("plan.mixed"))
    assigned = ranked.join(broadcast_if_small(partition_stats), ["k", "worker"])
    assigned = assigned.select(
        "piece", "k", rank.alias("rank"), sequence_id.alias("sequence_id")
    )
    offset = (
        F.sum(length).over(Window.partitionBy("sequence_id").orderBy("k", "rank"))
        - length
    )
    piece = col("piece").dropFields("sequence_id", "offset").alias("piece")
    return assigned.select(piece, "sequence_id", offset.alias("offset")).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``pieces`` (metadata for an attention mask) and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = aggregate("parts", lit(b""), lambda acc, piece: concat(acc, piece.ids))
    padded_ids = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )
