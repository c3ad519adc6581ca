import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.llm import joins, repeats
from skerry.llm.queries import repeat_report
from skerry.llm.repeats import cut_repeats, find_repeats_by_window, remove_repeats
from skerry.llm.suffix_arrays import build_lcp_array, build_suffix_array
from skerry.operators.execution import broadcast_if_small
from tests.llm.corpora import (
    EDGE_CASE_RECORDS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    load_sample_records,
)
from tests.support import sort_nulls_first, rows, sample_dir


def reference_remove_repeats(records, window):
    """Yield each document's ID, size, repeated spans and retained bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text in records]
    window_hashes = [
        [hash(text[start : start + window]) for start in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(
        records, texts, window_hashes, strict=True
    ):
        repeat_mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield doc_id, len(text), spans, b"".join(
            text[slice(*match.span())] for match in re.finditer(b"\0+", repeat_mask)
        )


def collect_repeat_removals(docs_df, window, **limits):
    results = cut_repeats(docs_df, window, **limits).collect()
    return sort_nulls_first(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=1, max_size=60
    ),
    st.integers(1, 99),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, limit):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp_lengths = [
        min(len(commonprefix([text[left:], text[right:]])), limit)
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == [0, *lcp_lengths]


def reference_remove_passages(records):
    """Remove repeats of over 50 words or at least 400 bytes; yield each document's repeat count, bytes removed and remaining text."""
    for (_, text), (_, size, spans, _) in zip(
        records, reference_remove_repeats(records, 200), strict=True
    ):
        data = (text or "").encode()
        removed_spans = [
            (start, end)
            for start, end in spans
            if end - start >= 400 or len(data[start:end].split()) > 50
        ]
        boundaries = [0, *(offset for span in removed_spans for offset in span), size]
        remaining_text = "".join(
            data[start:end].decode(errors="ignore")
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield len(removed_spans), size - len(remaining_text.encode()), remaining_text


def test_sample_corpus_matches_sliding_window_reference(spark):
    records = load_sample_records()
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            *passage_result,
        )
        for (doc_id, size, spans, retained), passage_result in zip(
            reference_remove_repeats(records, 400), reference_remove_passages(records)
        )
    ]
    assert rows(repeat_report(spark, sample_dir("sf0.01"))) == sorted(expected)
    assert any(row[6] > row[2] == 0 for row in expected)


def test_single_search_supports_multiple_window_sizes_with_two_level_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_UNSALTED_SHARDS", 2)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 32)
    rng, windows = random.Random(3), [25, 9, 14]
    records = [
        (
            n,
            "".join(
                rng.choices(["a", "b", "c", "a common passage"], k=rng.randrange(60))
            ),
        )
        for n in range(80)
    ]
    actual = find_repeats_by_window(
        make_corpus(spark, records), windows, shard_bytes=200, part_windows=50
    ).collect()
    for index, window in enumerate(windows):
        expected = {
            doc_id: spans
            for doc_id, _, spans, _ in reference_remove_repeats(records, window)
            if spans
        }
        assert {
            row.doc.doc_id: list(map(tuple, row.spans[index]))
            for row in actual
            if row.spans[index]
        } == expected


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 1, "part_windows": 20}])
def test_result_is_independent_of_shard_and_part_sizes(spark, limits):
    rng = random.Random(8)

    def random_text(max_length):
        return "".join(rng.choices(["a", "b", "\0", "é"], k=rng.randrange(max_length)))

    records = [
        (
            n,
            random_text(80)
            + "a passage in a third of the texts" * (n % 3 == 0)
            + random_text(80),
        )
        for n in range(150)
    ]
    assert collect_repeat_removals(
        make_corpus(spark, records), 11, **limits
    ) == sort_nulls_first(reference_remove_repeats(records, 11))


def test_result_is_unchanged_by_salted_anchors_and_joins_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (0,))
    records = [
        (
            n,
            generate_text(n, 20)
            + generate_text(99, 30) * (n % 3 == 0)
            + generate_text(100 + n, 20),
        )
        for n in range(90)
    ]
    assert collect_repeat_removals(
        make_corpus(spark, records), 50, shard_bytes=1000
    ) == sort_nulls_first(reference_remove_repeats(records, 50))


def test_handles_edge_case_rows_and_passages_near_window_length(spark):
    passage = generate_text(20, 200)
    long_text = generate_text(6, 50_000)
    extra_records = [
        (10, "1" + passage[:399] + "2"),
        (11, "3" + passage[:399] + "4"),
        (12, "5" + passage[400:800] + "6"),
        (None, passage[400:800]),
        (13, passage[800:1000]),
        (14, passage[1000:1200]),
        (15, passage[800:1200]),
        (16, "y" * 400),
        (17, "z" * 401),
        (18, long_text[2**18 - 300 : 2**18 + 600]),
    ]
    assert collect_repeat_removals(
        make_edge_case_corpus(spark, extra_records), 400
    ) == sort_nulls_first(
        reference_remove_repeats(EDGE_CASE_RECORDS + extra_records, 400)
    )


def test_remove_repeats_preserves_schema_and_character_boundaries(spark):
    passage = generate_text(20, 90)
    docs_df = make_edge_case_corpus(
        spark,
        [
            (10, f"one ä{passage}é two"),
            (11, f"three Ĥ{passage}è"),
            (12, f" {passage}\n"),
        ],
    )
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    unchanged_records = [
        record for record in EDGE_CASE_RECORDS if record[0] not in (4, 8)
    ]
    expected = [
        (doc_id, text, len(text) if text else None, "mine")
        for doc_id, text in unchanged_records
    ]
    assert rows(deduped_df, "doc_id", "text", "n_chars", "spans") == sort_nulls_first(
        [*expected, (10, "one  two", 8, "mine"), (11, "three ", 6, "mine")]
    )


def test_handles_empty_input(spark):
    assert rows(cut_repeats(make_corpus(spark, []))) == []
