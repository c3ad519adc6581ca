import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql.functions import col, xxhash64

from skerry.llm.queries import shard_manifest
from skerry.llm.sharding import (
    GROUP_TOLERANCE,
    QUANTIZATION_STEPS,
    read_shards,
    estimate_row_bytes,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_RECORDS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    load_sample_records,
)
from tests.support import sort_nulls_first, rows, sample_dir, table


def validated_bytes_by_shard(assignments):
    """Assert that each shard's slots are contiguous, then return the total bytes per shard."""
    sizes, next_slot = Counter(), Counter()
    for shard, slot, size in sorted(assignments):
        assert slot == next_slot[shard]
        next_slot[shard] += 1
        sizes[shard] += size
    return sizes


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark):
    texts = {doc_id: text.encode() for doc_id, text in load_sample_records()}
    manifest = rows(shard_manifest(spark, sample_dir("sf0.01")))
    assert [row[:4] + row[6:] for row in manifest] == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    sizes = validated_bytes_by_shard((row[4], row[5], row[1]) for row in manifest)
    assert sorted(sizes) == list(range(24))
    assert all(
        abs(size - sizes.total() / 24) <= max(row[1] for row in manifest)
        for size in sizes.values()
    )
    assert (
        len({(texts[row[0]], row[4]) for row in manifest}) - len(set(texts.values()))
        < 3
    )


def reference_shards(points, shard_ids, total_bytes, n_shards, byte_offset=0):
    """Map each document ID to a shard by recursively bisecting (coordinates, text hash, ID hash, size, ID) points."""
    if len(shard_ids) == 1:
        return {point[-1]: shard_ids[0] for point in points}
    extents = [
        max(values) - min(values)
        for values in zip(*(point[0] for point in points), strict=True)
    ]
    axis = extents.index(max(extents))
    mid = -(-len(shard_ids) // 2)
    points = sorted(points, key=lambda point: (point[0][axis], *point[1:]))
    group_keys = [(point[0][axis], point[1]) for point in points]
    cumulative_bytes = [0, *accumulate(point[3] for point in points)]

    def split_error(split):
        return abs(
            byte_offset
            + cumulative_bytes[split]
            - total_bytes * shard_ids[mid] // n_shards
        )

    split = min(
        (n for n in range(1, len(points)) if group_keys[n - 1] != group_keys[n]),
        key=split_error,
    )
    split = (
        split
        if split_error(split) <= GROUP_TOLERANCE * total_bytes / n_shards
        else min(range(len(cumulative_bytes)), key=split_error)
    )
    left_assignments = reference_shards(
        points[:split], shard_ids[:mid], total_bytes, n_shards, byte_offset
    )
    return left_assignments | reference_shards(
        points[split:],
        shard_ids[mid:],
        total_bytes,
        n_shards,
        byte_offset + cumulative_bytes[split],
    )


def test_shard_assignment_matches_recursive_reference(spark, out):
    rng = random.Random(4)
    unique_docs = [
        (
            f"{n} {generate_text(n, rng.randint(1, 30))}",
            rng.randrange(9),
            rng.randrange(65),
        )
        for n in range(300)
    ]
    records = [
        (n, *(rng.choice(unique_docs) if n % 3 else unique_docs[0]))
        for n in range(1500)
    ] + [(-1, "", 0, 0), (-2, "", 8, 64)]
    docs_df = table(spark, "doc_id INT, text STRING, x INT, y INT", records)
    points = [
        (
            (x * (QUANTIZATION_STEPS - 1) // 8, y * (QUANTIZATION_STEPS - 1) // 64),
            text_hash % QUANTIZATION_STEPS,
            id_hash % QUANTIZATION_STEPS,
            size,
            doc_id,
        )
        for x, y, text_hash, id_hash, size, doc_id in docs_df.select(
            "x",
            "y",
            xxhash64("text"),
            xxhash64("doc_id"),
            estimate_row_bytes(),
            "doc_id",
        ).collect()
    ]
    actual = rows(
        write_shards(docs_df, out, [col("x"), col("y")], shards=7),
        "doc_id",
        "shard",
        "text",
    )
    assert {row[0]: row[1] for row in actual} == reference_shards(
        points, range(7), sum(point[3] for point in points), 7
    )
    shards_per_text = Counter(
        text for text, _ in {(text, shard) for _, shard, text in actual if text}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        unique_docs[0][0]
    ]


def test_duplicates_share_a_shard_regardless_of_metadata(spark, tmp_path):
    docs_df = make_corpus(
        spark, [(n, generate_text(n // 2, 20)) for n in range(2000)]
    ).withColumn("n_chars", col("doc_id"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    shards = [
        shard
        for _, shard in rows(shard_manifest(spark, str(tmp_path)), "doc_id", "shard")
    ]
    assert shards[::2] == shards[1::2] and len(set(shards)) == 24


def test_grid_is_split_into_quadrants_along_widest_axis(spark, out):
    grid_df = table(
        spark,
        "doc_id INT, text STRING, x INT, y INT",
        [(n, "ab", n % 8, n // 8) for n in range(64)],
    )
    quadrants_by_shard = defaultdict(set)
    for shard, x, y in rows(
        write_shards(grid_df, out, [col("x"), col("y")], target_bytes=160),
        "shard",
        "x",
        "y",
    ):
        quadrants_by_shard[shard].add((x // 4, y // 4))
    assert quadrants_by_shard == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_duplicates_from_single_source_are_split_evenly_across_files(spark, out):
    values = [None, float("nan"), float("inf"), 1.0]
    records = [(n, "same", "hot", values[n % 4]) for n in range(300)]
    docs_df = table(spark, "doc_id INT, text STRING, source STRING, x DOUBLE", records)
    write_shards(docs_df, out, [col("source"), col("x")], shards=3, file_bytes=500)
    written_df = read_shards(spark, out).withColumn("size", estimate_row_bytes())
    assert validated_bytes_by_shard(rows(written_df, "shard", "slot", "size")) == {
        0: 1200,
        1: 1200,
        2: 1200,
    }


def test_writes_all_edge_case_rows_and_preserves_columns(spark, out):
    docs_df = make_edge_case_corpus(spark)
    written_df = write_shards(docs_df, out, [col("lang"), col("n_chars")], shards=4)
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert rows(written_df, "doc_id", "text", "size") == sort_nulls_first(
        (*record, "mine") for record in EDGE_CASE_RECORDS
    )
    assert validated_bytes_by_shard(
        rows(written_df.select("shard", "slot", estimate_row_bytes()))
    ).keys() <= {0, 1, 2, 3}


def test_handles_empty_input(spark, out):
    assert (
        rows(write_shards(make_corpus(spark, []), out, [col("lang")], shards=3)) == []
    )
