"""Tests for hard-negative mining, checked against a brute-force all-pairs reference."""

import math
from unittest.mock import Mock, patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast, SparkContext
from pyspark.sql.functions import col

from skerry.llm import angles
from skerry.llm.angles import HIGHEST, LOWEST, Points, ScoreRangeSearch
from skerry.llm.corpus import SCHEMAS
from skerry.llm.hard_negatives import (
    iter_anchor_blocks,
    build_angle_index,
    mine_hard_negatives,
)
from skerry.llm.queries import training_triplets
from tests.llm.corpora import load_sample_records, with_conflicting_columns
from tests.support import rows, sample_dir, collect_shuffle_metrics, table

COLUMNS = ("vec_id", "embedding", "label")


def reference_triplets(records, anchor_stride):
    valid_records = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor_id, (anchor_vector, anchor_label) in valid_records.items():
        if anchor_id % anchor_stride:
            continue
        scores = {
            vec_id: sum(map(int.__mul__, anchor_vector, vector))
            for vec_id, (vector, _) in valid_records.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive_id in [
            vec_id for vec_id in ranked_ids if valid_records[vec_id][1] == anchor_label
        ][:5]:
            positive_score = scores[positive_id]
            negative_ids = [
                n
                for n in ranked_ids
                if valid_records[n][1] != anchor_label
                and 80 * positive_score <= 100 * scores[n] <= 100 * positive_score
            ]
            yield from (
                (anchor_id, positive_id, rank, n, positive_score, scores[n])
                for rank, n in enumerate(negative_ids[:5], start=1)
            )


def collect_hard_negatives(spark, records, anchor_stride, **options):
    embeddings_df = with_conflicting_columns(
        table(spark, SCHEMAS["embeddings"], records).withColumnRenamed("label", "given")
    )
    embeddings_df = embeddings_df.withColumn("label", col("given")).repartition(3)
    return rows(
        mine_hard_negatives(
            embeddings_df, col("vec_id") % anchor_stride == 0, **options
        )
    )


def generate_clustered_vectors(num_vectors, num_clusters, dim, noise_std):
    rng = np.random.default_rng(13)
    centroids = rng.normal(size=(num_clusters, dim))
    return centroids[rng.integers(num_clusters, size=num_vectors)] + rng.normal(
        scale=noise_std, size=(num_vectors, dim)
    )


def points(vectors, references):
    ids = np.arange(len(vectors))
    return Points(ids, ids % 2, vectors, *angles.norms_and_angles(vectors, references))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=2, max_size=8
    ),
    st.integers(0, 28),
)
def test_score_bounds_hold_for_parallel_opposite_and_zero_vectors(vectors, shift_bits):
    vectors = np.array(vectors) << shift_bits
    all_points = points(vectors, angles.fit_references(vectors, 3))
    all_points = all_points._replace(
        angles=all_points.angles.astype(np.float32).astype(float)
    )
    for tile in (all_points, all_points.take(slice(1)), all_points.take(slice(2))):
        scores = vectors @ tile.vectors.T
        for lower, upper in (
            angles.tile_bounds(all_points, tile),
            angles.pair_bounds(all_points, tile, 0),
        ):
            assert (lower <= scores).all() and (scores <= upper).all()


def test_prunes_most_pairs_of_clustered_vectors():
    vectors = np.floor(256 * generate_clustered_vectors(8000, 16, 32, 0.1)).astype(
        np.int32
    )
    all_points = points(vectors, angles.fit_references(vectors[:1000], 16))
    anchors = all_points.take(slice(0, None, 100))
    nearest_reference = all_points.angles.argmin(axis=1)
    self_scores = (anchors.norms[:, None] ** 2).astype(np.int64)
    bounded_range = (self_scores * 4 // 5, self_scores)
    unbounded_range = (
        np.full_like(self_scores, LOWEST),
        np.full_like(self_scores, HIGHEST),
    )
    for score_range, max_scored_fraction in (
        (bounded_range, 0.1),
        (unbounded_range, 0.4),
    ):
        search = ScoreRangeSearch(anchors, *score_range, 5, same_label=False)
        for reference in range(16):
            search.offer(all_points.take(nearest_reference == reference), reference)
        assert (
            0
            < search.scored_pairs
            < max_scored_fraction * len(anchors.ids) * len(vectors) / 2
        )


def test_sample_embeddings_match_brute_force_reference(spark):
    expected = sorted(
        reference_triplets(load_sample_records("embeddings", COLUMNS, "sf0.1"), 100)
    )
    assert rows(training_triplets(spark, sample_dir("sf0.1"))) == expected and expected


@pytest.mark.parametrize(
    "options", [{}, {"block_anchors": 30, "references": 2, "sample_rows": 5}]
)
def test_matches_reference_with_clusters_duplicates_and_anchor_blocks(spark, options):
    vectors = (
        generate_clustered_vectors(900, 6, 8, 0.2) * np.linspace(0.5, 1.5, 900)[:, None]
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    records = [(n - 450, vector.tolist(), n % 4) for n, vector in enumerate(vectors)]
    assert collect_hard_negatives(spark, records, 10, **options) == sorted(
        reference_triplets(records, 10)
    )


def test_anchor_blocks_read_disjoint_files_without_shuffle(spark, out):
    embeddings_df = table(
        spark, SCHEMAS["embeddings"], [(n, [1.0, n / 8], 0) for n in range(50)]
    ).repartition(5)
    blocks = list(
        iter_anchor_blocks(
            build_angle_index(embeddings_df, col("vec_id") % 2 == 0, sample_rows=1),
            10,
            out,
        )
    )
    anchors = [(n,) for n in range(0, 50, 2)]
    assert [rows(block, "vec_id") for block in blocks] == [
        anchors[:10],
        anchors[10:20],
        anchors[20:],
    ]
    files = [file for block in blocks for file in block.inputFiles()]
    assert (
        len(set(files)) == len(files)
        and collect_shuffle_metrics(blocks[0], "shuffleRecordsWritten") == []
    )


def test_destroys_each_anchor_broadcast_before_creating_the_next(spark):
    records = [(n, [1.0, n / 8], n // 2 % 2) for n in range(6)]
    call_recorder = Mock()
    with (
        patch.object(
            SparkContext, "broadcast", autospec=True, side_effect=SparkContext.broadcast
        ) as mock_broadcast,
        patch.object(
            Broadcast, "destroy", autospec=True, side_effect=Broadcast.destroy
        ) as mock_destroy,
    ):
        call_recorder.attach_mock(mock_broadcast, "sent")
        call_recorder.attach_mock(mock_destroy, "released")
        assert collect_hard_negatives(spark, records, 2, block_anchors=2) == sorted(
            reference_triplets(records, 2)
        )
    assert [name for name, _, _ in call_recorder.mock_calls] == ["sent", "released"] * 4


def test_handles_edge_case_rows_and_score_range_boundaries(spark):
    quantized_vectors = {
        0: [1],
        1: [100],
        2: [100],
        3: [101],
        4: [80],
        5: [79],
        6: [],
        7: [0, 9],
        8: [-5],
        9: [-5],
        10: [2**30, 1],
    }
    records = [
        (n, [x / 256 for x in vector], int(n in (0, 1, 6, 8)))
        for n, vector in quantized_vectors.items()
    ]
    invalid_vectors = [None, [None], [math.nan], [math.inf], [0.375, -math.inf]]
    records += [(20 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    records += [
        (30, [0.375], None),
        (None, [0.375], 0),
        records[2],
        (11, [2.0**22], 0),
        (12, [2.0**22], 1),
    ]
    actual = collect_hard_negatives(spark, records, 1)
    assert actual == sorted(reference_triplets(records, 1))
    assert [row[1:4] for row in actual if row[0] == 0 and row[1] < 10] == [
        (1, 1, 2),
        (1, 2, 4),
        (6, 1, 7),
    ]


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        collect_hard_negatives(spark, [(0, [1e30], 1)], 1)


@pytest.mark.parametrize("records", [[], [(0, [], 1)], [(1, [1.0], 1), (3, [1.0], 2)]])
def test_returns_no_triplets_without_rows_positives_or_anchors(spark, records):
    assert collect_hard_negatives(spark, records, 2) == []
