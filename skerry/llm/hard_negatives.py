"""Exact hard negative mining: find rows with a different label that score just below one of an anchor's positives.

The index stores each row once with its norm and its angles to a few reference directions, sorted so that adjacent rows
have similar angles. Anchors are broadcast in bounded-size blocks. The index is scanned twice per block, first for the
positives and then for the score range below each positive. Only each task's top-k results are shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    xxhash64,
)

from skerry.functions.numbers import is_finite
from skerry.llm.angles import (
    HIGHEST,
    LOWEST,
    Points,
    ScoreRangeSearch,
    fit_references,
    norms_and_angles,
)
from skerry.llm.batches import Batches, map_batches, run_bounds
from skerry.operators.numbering import add_row_numbers
from skerry.operators.reshape import empty_table
from skerry.operators.versions import get_latest_rows
from skerry.session import materialize, resolve_output_dir

TILE_ROWS = 256
# The inner product of two vectors within this norm fits in 64 bits.
MAX_NORM = 2**31 - 1
INDEX_SCHEMA = """
    vec_id BIGINT, label BIGINT, is_anchor BOOLEAN, vector ARRAY<INT>,
    norm DOUBLE, angles ARRAY<FLOAT>, reference BIGINT
"""
TRIPLETS_SCHEMA = """
    anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT
"""


def _to_padded_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_points(batch: pa.RecordBatch) -> Points:
    vectors, angles = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("vector", "angles")
    )
    ids, labels, norms = (
        batch[name].to_numpy() for name in ("vec_id", "label", "norm")
    )
    return Points(ids, labels, vectors, norms, angles.astype(float))


def _add_angles(batches: Batches, references: np.ndarray) -> Batches:
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], references.shape[1])
        norms, angles = norms_and_angles(vectors, references)
        vector_columns = {
            "vector": _to_list_array(vectors),
            "norm": norms,
            "angles": _to_list_array(angles.astype(np.float32)),
        }
        key_columns = {name: batch[name] for name in ("vec_id", "label", "is_anchor")}
        yield pa.record_batch(
            {**key_columns, **vector_columns, "reference": angles.argmin(axis=1)}
        )


def _sample_rows(df: DataFrame, count: int, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` of ``count`` rows. Pre-filter by hash, as a limit collects rows from every task."""
    id_hash = xxhash64("vec_id")
    return (
        df.filter(id_hash % max(count // (2 * sample_size), 1) == 0)
        .orderBy(id_hash)
        .limit(sample_size)
    )


def build_angle_index(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    references: int = 16,
    sample_rows: int = 4096,
) -> DataFrame:
    """Materialize the valid rows with their quantized ``vector``, ``norm``, ``angles`` and nearest ``reference``.

    The reference directions are fitted on at most ``sample_rows`` rows. They affect search speed but not the results.
    """
    all_finite = forall(
        "embedding", lambda component: is_finite(component).eqNullSafe(True)
    )
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & all_finite
    )
    quantized = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    key_columns = [
        col("vec_id").cast("long"),
        xxhash64("label"),
        is_anchor.eqNullSafe(True),
    ]
    rows = valid_df.select(*key_columns, quantized).toDF(
        "vec_id", "label", "is_anchor", "vector"
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    count, max_dim, max_norm = rows.agg(
        F.count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    if (max_norm or 0) >= MAX_NORM:
        raise ValueError(
            f"A vector of norm {max_norm / scale:g} would overflow the scores; choose a smaller scale"
        )

    rows = rows.withColumn("vector", col("vector").cast("ARRAY<INT>"))
    sample = _sample_rows(rows, count, sample_rows).toArrow()["vector"].combine_chunks()
    add_angles = partial(
        _add_angles,
        references=fit_references(_to_padded_matrix(sample, max_dim or 1), references),
    )
    deduplicated = get_latest_rows(rows, ["vec_id"], "vector", "label", "is_anchor")
    index = map_batches(deduplicated, add_angles, INDEX_SCHEMA)
    return materialize(index.sortWithinPartitions("reference", array_min("angles")))


def iter_anchor_blocks(
    index: DataFrame, block_anchors: int, path: str
) -> Iterator[DataFrame]:
    """Yield the anchors in blocks ordered by id, each stored as its own partition so reading it scans no other rows."""
    ranked = add_row_numbers(index.filter("is_anchor"), ["vec_id"], "rank")
    blocks = ranked.withColumn("block", floor(col("rank") / block_anchors)).drop("rank")
    blocks.write.parquet(path, partitionBy="block")
    for block_id in range(ceil(ranked.count() / block_anchors)):
        yield index.sparkSession.read.schema(INDEX_SCHEMA).parquet(
            f"{path}/block={block_id}"
        )


def _search_partition(batches: Batches, request: Broadcast) -> Batches:
    search = ScoreRangeSearch(*request.value)
    for batch in filter(len, batches):
        points = _to_points(batch)
        references = batch["reference"].to_numpy()
        for run_start, run_end in pairwise(run_bounds(references)):
            for start in range(run_start, run_end, TILE_ROWS):
                search.offer(
                    points.take(slice(start, min(start + TILE_ROWS, run_end))),
                    references[start],
                )
    yield pa.record_batch(search.found())


@contextmanager
def _search_top_k(
    index: DataFrame,
    anchors: Points,
    low: np.ndarray,
    high: np.ndarray,
    count: int,
    same_label: bool,
) -> Iterator[DataFrame]:
    """Run a ``ScoreRangeSearch`` over the index and yield the top ``count`` rows per score range, with their ``rank``.

    Materialize the result inside the context. The broadcast is destroyed on exit, so no node ever holds more than one
    block of anchors.
    """
    request = index.sparkSession.sparkContext.broadcast(
        (anchors, low, high, count, same_label)
    )
    schema = "anchor_id BIGINT, window BIGINT, vec_id BIGINT, score BIGINT"
    candidates = map_batches(index, partial(_search_partition, request=request), schema)
    rank = row_number().over(
        Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "vec_id")
    )
    try:
        yield candidates.withColumn("rank", rank).filter(col("rank") <= count)
    finally:
        request.destroy()


def _negative_score_ranges(
    anchors: Points, positives: pa.Table, count: int, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a range per anchor and rank, from ``min_percent`` to 100% of the positive's score; empty if missing."""
    low, high = (
        np.full((len(anchors.ids), count), bound) for bound in (HIGHEST, LOWEST)
    )
    indices = (
        np.searchsorted(anchors.ids, positives["anchor_id"].to_numpy()),
        positives["window"].to_numpy() - 1,
    )
    high[indices] = positives["positive_score"].to_numpy()
    quotient, remainder = np.divmod(high[indices], 100)
    low[indices] = quotient * min_percent - (-remainder * min_percent // 100)
    return low, high


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    block_anchors: int = 8192,
    **index_options: int,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from rows with an integer ``vec_id``, ``embedding`` and ``label``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, then ascending id. An anchor's positives are the top ``n_positives``
    other rows with the same label. For each positive, the top ``n_negatives`` rows with a different label that score
    between ``min_percent`` and 100% of its score are returned, ranked from 1. A positive that scores below zero has no
    negatives. The result is identical to a brute-force comparison of all pairs.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns are dropped, and empty input
    gives empty output. Raises ``ValueError`` if a vector's norm is large enough to overflow a 64-bit score.
    """
    if min(n_positives, n_negatives, block_anchors) < 1 or not 0 <= min_percent <= 100:
        raise ValueError(
            "The counts must be positive, and min_percent between 0 and 100"
        )
    spark = embeddings.sparkSession
    index = build_angle_index(embeddings, is_anchor, **index_options)
    # Use fewer, larger tasks: each narrows its score ranges early and emits its top-k rows only once.
    index = index.coalesce(2 * spark.sparkContext.defaultParallelism)
    output_dir = resolve_output_dir(spark, None)
    path = f"{output_dir}/triplets.parquet"
    n_blocks = 0
    for n_blocks, block in enumerate(
        iter_anchor_blocks(index, block_anchors, f"{output_dir}/anchors.parquet"),
        start=1,
    ):
        anchors = _to_points(
            block.toArrow().sort_by("vec_id").combine_chunks().to_batches()[0]
        )
        unbounded_ranges = (
            np.full((len(anchors.ids), 1), bound) for bound in (LOWEST, HIGHEST)
        )
        with _search_top_k(
            index, anchors, *unbounded_ranges, n_positives, same_label=True
        ) as top_k:
            positives = top_k.select("anchor_id", "rank", "vec_id", "score")
            positives = materialize(
                positives.toDF("anchor_id", "window", "positive_id", "positive_score")
            )
        score_ranges = _negative_score_ranges(
            anchors, positives.toArrow(), n_positives, min_percent
        )
        with _search_top_k(
            index, anchors, *score_ranges, n_negatives, same_label=False
        ) as top_k:
            negatives = top_k.withColumnsRenamed(
                {"vec_id": "negative_id", "score": "negative_score"}
            )
            negatives.join(broadcast(positives), ["anchor_id", "window"]).drop(
                "window"
            ).write.parquet(path, mode="append")
    return (
        spark.read.schema(TRIPLETS_SCHEMA).parquet(path)
        if n_blocks
        else empty_table(spark, TRIPLETS_SCHEMA)
    )
