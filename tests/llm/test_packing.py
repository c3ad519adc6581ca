import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.llm.corpus import tokenizer_path
from skerry.llm.packing import assemble_sequences, chunk_documents, cuts, pack_pieces
from skerry.llm.queries import TOKENIZER, packing_manifest
from skerry.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_RECORDS,
    make_corpus,
    make_edge_case_corpus,
    make_reference_tokenizer,
    load_sample_records,
)
from tests.support import rows, sample_dir, table


def validated_lengths_by_sequence(placements, capacity):
    """Assert that pieces are contiguous and within capacity, then return the piece lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


def reference_packed_classes(lengths, capacity):
    """Pack pieces sequentially, merge the open sequences by first fit, and return the size classes per sequence."""
    closed_sequences = []
    open_sequences = defaultdict(list)
    mixed_sequences = []
    for k in (capacity // length for length in lengths):
        open_sequences[k].append(k)
        if len(open_sequences[k]) == k:
            closed_sequences.append(open_sequences.pop(k))

    def used_capacity(classes):
        return sum(capacity // k for k in classes)

    for partial_sequence in sorted(
        sorted(open_sequences.values()), key=lambda classes: -used_capacity(classes)
    ):
        if candidates := [
            sequence
            for sequence in mixed_sequences
            if used_capacity(sequence + partial_sequence) <= capacity
        ]:
            candidates[0] += partial_sequence
        else:
            mixed_sequences.append(partial_sequence)
    return sorted(closed_sequences) + list(map(sorted, mixed_sequences))


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(tokenizer_path(name))
    tokenize = make_reference_tokenizer(name)
    alphabet = st.sampled_from([*"aBst.,'!1 \n \x1cΣİéJ̌́", "'ll"]) | st.characters(
        codec="utf-8"
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(alphabet, max_size=20).map("".join), max_size=5))
    def check(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(tokenize, texts)
        )

    check()


@given(st.integers(1, 20_000), st.integers(1, 5000), st.floats(0, 0.5))
@settings(database=None)
def test_pieces_cover_document_contiguously_and_fill_slots(n_tokens, capacity, slack):
    starts, lengths = zip(*cuts(n_tokens, capacity, slack), strict=True)
    assert [*starts, n_tokens] == [0, *accumulate(lengths)]
    for length in lengths:
        k = capacity // length
        assert k * length >= (1 - slack) * capacity or length == capacity // k


def test_sample_corpus_is_packed_losslessly_with_low_padding(spark):
    tokenize = make_reference_tokenizer(TOKENIZER)
    ids_by_doc = {
        doc_id: np.array([*tokenize(text), 2], "<u4")
        for doc_id, text in load_sample_records()
    }
    manifest = rows(packing_manifest(spark, sample_dir("sf0.01")))
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in manifest:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sequences = validated_lengths_by_sequence(
        [(row[5], row[6], row[2]) for row in manifest], 4096
    )
    assert packed_counts.total() / (4096 * len(sequences)) > 0.98
    mixed_sequences = [
        lengths
        for lengths in sequences
        if any(4096 // length != len(lengths) for length in lengths)
    ]
    assert len(mixed_sequences) <= len({4096 // row[2] for row in manifest})


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    tokenize = make_reference_tokenizer(TOKENIZER)
    packed_df = pack_pieces(
        chunk_documents(
            make_edge_case_corpus(spark), tokenizer_path(TOKENIZER), 2, 100
        ),
        100,
    ).cache()
    validated_lengths_by_sequence(
        rows(packed_df, "sequence_id", "offset", "length"), 100
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df, pad_id=7, capacity=100).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert token_ids[sequence.n_tokens :] == [7] * (100 - sequence.n_tokens) * (
            sequence.n_tokens.bit_count() > 1
        )
        for piece in sequence.pieces:
            actual.update(
                (piece.doc_id, piece.start + n, token_ids[piece.offset + n])
                for n in range(piece.length)
            )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in EDGE_CASE_RECORDS
        for token in enumerate([*tokenize(text), 2])
    )


def test_equal_length_pieces_fill_sequences_across_partitions(spark):
    pieces_df = table(
        spark, "length BIGINT, k STRING, offset STRING", [(3, "mine", "old")] * 31
    ).repartition(7)
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert packed_df.columns == ["length", "k", "sequence_id", "offset"]
    assert validated_lengths_by_sequence(
        rows(packed_df, "sequence_id", "offset", "length"), 10
    ) == [[3, 3, 3]] * 10 + [[3]]


@pytest.mark.parametrize("workers", [1, 7])
def test_distributed_packing_matches_sequential_reference(spark, workers):
    lengths = [
        *np.random.default_rng(3).geometric(0.05, 900).clip(max=100).tolist(),
        *[9] * 450,
    ]
    packed_df = pack_pieces(
        table(spark, "length BIGINT", zip(lengths)).repartition(workers), capacity=100
    )
    sequences = validated_lengths_by_sequence(
        rows(packed_df, "sequence_id", "offset", "length"), 100
    )
    assert [
        [100 // length for length in sequence] for sequence in sequences
    ] == reference_packed_classes(lengths, 100)
    assert Counter(length for sequence in sequences for length in sequence) == Counter(
        lengths
    )


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(Exception, match="1 to 10 ids"):
        pack_pieces(table(spark, "length BIGINT", [(11,)]), capacity=10)


def test_handles_empty_input(spark):
    assert (
        rows(
            pack_pieces(
                chunk_documents(make_corpus(spark, []), tokenizer_path(TOKENIZER), 2)
            )
        )
        == []
    )
