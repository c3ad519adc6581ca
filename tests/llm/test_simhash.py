import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skerry.llm import joins
from skerry.llm.queries import near_duplicate_report
from skerry.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_RECORDS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    load_sample_records,
)
from tests.support import sort_nulls_first, rows, sample_dir, table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=3):
    """Label each fingerprint with the lowest index in its connected component, using all-pairs Hamming distances."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def reference_duplicate_groups(records):
    fingerprints = [reference_fingerprint(text) for _, text in records]
    labels = reference_connected_components(fingerprints)
    min_id_by_label = {}
    for (doc_id, _), label in zip(records, labels, strict=True):
        if doc_id is not None:
            min_id_by_label[label] = min(doc_id, min_id_by_label.get(label, doc_id))
    return sort_nulls_first(
        (record[0], fingerprint, min_id_by_label.get(label))
        for record, fingerprint, label in zip(records, fingerprints, labels)
    )


def test_sample_corpus_matches_all_pairs_reference(spark):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_duplicate_groups(
            load_sample_records()
        )
    ]
    assert rows(near_duplicate_report(spark, sample_dir("sf0.01"))) == expected


def test_handles_edge_case_rows(spark):
    actual = rows(find_near_duplicate_groups(make_edge_case_corpus(spark)))
    assert sort_nulls_first(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == reference_duplicate_groups(EDGE_CASE_RECORDS)


def test_salting_does_not_split_duplicate_group(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    records = [
        (
            n,
            (
                generate_text(n, 40)
                if n % 3
                else generate_text(0, 2000) + " more" * (n % 2)
            ),
        )
        for n in range(90)
    ]
    actual = rows(find_near_duplicate_groups(make_corpus(spark, records)))
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ] == reference_duplicate_groups(records)


@pytest.mark.parametrize(
    ("max_distance", "slice_rows"), [(3, 1024), (3, 16), (5, 1024)]
)
def test_components_are_complete_with_transitive_chains_and_skewed_anchors(
    spark, max_distance, slice_rows
):
    rng = random.Random(max_distance)
    fingerprints = set()

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << position for position in rng.sample(positions, n_bits))

    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(
                value := flip_bits(
                    value, rng.choice([1, max_distance, max_distance, max_distance + 1])
                )
            )
    fingerprints |= {flip_bits(value, 3, range(31, 64)) for _ in range(200)}
    signed = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))
    labels = reference_connected_components(signed.view(np.uint64), max_distance)
    expected = [
        (value, signed[label])
        for value, label in zip(signed, labels)
        if labels.count(label) > 1
    ]
    fingerprints_df = table(
        spark, "fingerprint BIGINT", [(value,) for value in signed.tolist()]
    )
    assert (
        rows(find_fingerprint_components(fingerprints_df, max_distance, slice_rows))
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    long_text = generate_text(6, 50_000)
    docs_df = make_edge_case_corpus(
        spark,
        [
            (20, generate_text(1, 90).upper()),
            (21, long_text + " more"),
            (22, generate_text(3, 90)),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_ids = [None, -6, 1, 4, 5, 5, 7, 8, 20, 2**62]
    assert rows(deduped_df, "doc_id", "doc", "row", "copy") == [
        (doc_id, "mine", "mine", "mine") for doc_id in expected_ids
    ]


def test_handles_empty_input(spark):
    assert rows(find_near_duplicate_groups(make_corpus(spark, []))) == []
