"""Near-duplicate detection with SimHash, bucketing fingerprints by the anchor points of a covering code.

The anchors are the codewords of the perfect Hamming code of length 31, whose covering radius is 1. A code over all 64
bits would need about ten thousand copies of each fingerprint, so it is applied to 31 bits of each half: fingerprints
within Hamming distance ``d`` are within ``d // 2`` in at least one half. Each half is replicated to every anchor within
the covering radius plus that threshold (16 anchors for ``d = 3``), which includes the nearest anchor of each neighbour.
See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014).
"""

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from skerry.llm.batches import (
    Batches,
    map_batches,
    map_text_chunks,
    sizes_to_offsets,
    rebatch_by_key,
)
from skerry.llm.corpus import array_literal, select_keyed_rows, select_keyed_texts
from skerry.llm.joins import salted_join
from skerry.operators.components import connected_components
from skerry.operators.execution import broadcast_if_small, prevent_broadcast
from skerry.session import materialize

SEED = 42
CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
# Number of `home` fingerprints (those at their nearest anchor) compared with the rest of their cell at a time.
COMPARISON_BATCH_SIZE = 256


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed 64-bit fingerprint in which a bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> Batches:
    fingerprints = [
        simhash(text, shingle_words)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    yield pa.record_batch(
        {"doc": batch["doc"], "fingerprint": pa.array(fingerprints, pa.int64())}
    )


def _explode_anchors(halves: DataFrame, radius: int) -> DataFrame:
    """Return one row per ``anchor`` within the radius of each ``half``, flagging the nearest as ``home``.

    XORing a word with any bit mask that has the same syndrome yields a codeword.
    """
    flip_masks: list[list[int]] = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> n & 1)
        for n in range(CHECK_BITS)
    ]
    syndrome = sum(
        bit_count(col("half").bitwiseAND(mask)) % 2 * 2**n
        for n, mask in enumerate(parity_masks)
    )
    exploded = halves.select(
        "*",
        posexplode(array_literal(flip_masks, "ARRAY<ARRAY<BIGINT>>")[syndrome]).alias(
            "nth", "flip"
        ),
    )
    return exploded.withColumns(
        {"anchor": col("half").bitwiseXOR(col("flip")), "home": col("nth") == 0}
    )


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Replicate distinct fingerprints to the ``cell`` of each nearby anchor.

    To handle skew, the fingerprints of a hot anchor are hashed into slices, with one cell per pair of slices. Halves
    that occur only once are excluded from the counts, since the number of distinct halves near an anchor is bounded.
    """
    radius = COVERING_RADIUS + max_distance // 2
    half_columns = [
        shiftright("fingerprint", 32 * n).bitwiseAND(2**CODE_BITS - 1)
        + (n << CODE_BITS)
        for n in range(2)
    ]
    halves = fingerprints.withColumn("half", explode(array(*half_columns)))
    hot_anchors = _explode_anchors(
        halves.groupBy("half").count().filter(col("count") > 1), radius
    ).groupBy("anchor")
    hot_anchors = hot_anchors.agg(
        ceil(F.sum("count") / slice_rows).alias("slices")
    ).filter(col("slices") > 1)
    replicas = (
        _explode_anchors(halves, radius)
        .join(broadcast_if_small(hot_anchors), "anchor", "left")
        .fillna({"slices": 1})
    )
    replicas = replicas.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    )
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    pair_id = least(slice_id, "other") * col("slices") + greatest(slice_id, "other")
    return replicas.select(
        shiftleft(pair_id, 32).bitwiseOR(col("anchor")).alias("cell"),
        "fingerprint",
        "home",
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to the given pairs of rows and return the root of every row."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compare_in_cells(batches: Batches, max_distance: int) -> Batches:
    """Compare each ``home`` fingerprint with all others in its cell and yield a spanning forest of the matches."""
    for batch in rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        home_indices = np.flatnonzero(batch["home"].to_numpy(zero_copy_only=False))
        roots = np.arange(len(cells))
        for probe_indices in np.split(
            home_indices,
            range(COMPARISON_BATCH_SIZE, len(home_indices), COMPARISON_BATCH_SIZE),
        ):
            starts = np.searchsorted(cells, cells[probe_indices])
            sizes = np.searchsorted(cells, cells[probe_indices], side="right") - starts
            left = np.repeat(probe_indices, sizes)
            right = np.arange(len(left)) + np.repeat(
                starts - sizes_to_offsets(sizes)[:-1], sizes
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_pairs(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(cells)))
        yield pa.record_batch(
            {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, slice_rows: int = 1024
) -> DataFrame:
    """Map each ``fingerprint`` with a neighbour within ``max_distance`` to its connected component's minimum, ``root``.

    No matches are missed. A task compares about ``2 * slice_rows`` fingerprints at a time, regardless of skew.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must lie between 0 and 7")
    cells = _assign_cells(
        fingerprints.select("fingerprint").distinct(), max_distance, slice_rows
    )
    compare = partial(_compare_in_cells, max_distance=max_distance)
    edges = map_batches(
        cells.repartition("cell").sortWithinPartitions("cell"),
        compare,
        "one BIGINT, other BIGINT",
    )
    return connected_components(edges, "one", "other").toDF("fingerprint", "root")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the key, ``fingerprint`` and component ``root`` of every row."""
    texts = select_keyed_texts(docs)
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, fingerprint BIGINT"
    fingerprints = materialize(
        map_text_chunks(
            texts, partial(_compute_fingerprints, shingle_words=shingle_words), schema
        )
    )
    counts = materialize(fingerprints.groupBy("fingerprint").count())
    roots = counts.join(
        prevent_broadcast(find_fingerprint_components(counts, max_distance)),
        "fingerprint",
        "left",
    )
    return materialize(
        salted_join(
            fingerprints,
            roots.withColumn("root", coalesce("root", "fingerprint")),
            "fingerprint",
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id``, the minimum ID in the connected component.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle forms a single
    shingle. Null and blank texts have fingerprint zero, which is matched like any other. The output has one row per
    input row. Sharing an ID does not connect two texts, and ``component_id`` is null only if all its rows have null IDs.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("doc.doc_id").alias("component_id"), count("*").alias("count")
    )
    return salted_join(members, component_ids, "root").select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest ID is kept, with nulls last. Ties are broken by text hash and then by the other columns,
    and identical rows are reduced to one copy. Null and blank texts form one group.
    """
    sort_key = struct(col("doc.doc_id").isNull(), "doc")
    key_counts = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root", "doc")
        .count()
    )
    canonical_keys = (
        key_counts.groupBy("root")
        .agg(min_by("doc", sort_key).alias("doc"))
        .select("doc", lit(True).alias("stays"))
    )
    duplicate_keys = key_counts.join(canonical_keys, "doc", "left").filter(
        col("stays").isNull() | (col("count") > 1)
    )
    duplicate_keys = materialize(duplicate_keys.select("doc", "stays"))
    rows = select_keyed_rows(docs)
    unique_rows = rows.join(
        broadcast_if_small(duplicate_keys.select("doc")), "doc", "left_anti"
    )
    tied_rows = rows.join(
        broadcast_if_small(duplicate_keys.filter("stays").select("doc")),
        "doc",
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(col("row").cast("string"))
    )
    return unique_rows.select("row.*").union(
        tied_rows.withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .select("row.*")
    )
