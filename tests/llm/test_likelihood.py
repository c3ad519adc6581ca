import zlib
from collections import Counter
from functools import cache
from math import log10, prod

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skerry.llm.corpus import tokenizer_path
from skerry.llm.lattice import Lattice, PieceTrie, Vocabulary
from skerry.llm.likelihood import score_likelihood
from skerry.llm.queries import SUBWORD_VOCABULARY, likelihood_scores
from tests.llm.corpora import (
    EDGE_CASE_RECORDS,
    make_corpus,
    make_edge_case_corpus,
    load_sample_records,
)
from tests.support import sort_nulls_first, rows, sample_dir

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
TINY_VOCABULARY = Vocabulary(
    [b"", b" ", b"a", b"b", b" a", b"ab", b"bab", b" aba"],
    np.array([1, 2, 3, 4, 5, 6, 7, 2]) / 30,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path(SUBWORD_VOCABULARY))


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def spellings(word):
    """Return every segmentation of a token under the tiny vocabulary, as lists of piece IDs."""

    def enumerate_segmentations(suffix):
        if not suffix:
            yield []
        for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
            if piece and suffix.startswith(piece):
                yield from (
                    [piece_id, *tail]
                    for tail in enumerate_segmentations(suffix[len(piece) :])
                )

    return list(enumerate_segmentations(b" " + word)) if word else [[0]]


def reference_likelihood(word, probabilities):
    return sum(prod(probabilities[segmentation]) for segmentation in spellings(word))


def reference_token_counts(word_counts):
    piece_counts = np.zeros(len(TINY_VOCABULARY.pieces))
    for word, count in word_counts.items():
        likelihood = reference_likelihood(word, TINY_VOCABULARY.probabilities)
        for segmentation in spellings(word):
            np.add.at(
                piece_counts,
                segmentation,
                count * prod(TINY_VOCABULARY.probabilities[segmentation]) / likelihood,
            )
    return piece_counts


def assert_base_matches(actual, records, is_held_out):
    train_counts = Counter(
        token
        for doc_id, text in records
        if not is_held_out(doc_id)
        for token in tokens(text)
    )
    total, expected = train_counts.total(), []
    for doc_id, text in records:
        token_counts = [train_counts[token] for token in tokens(text)]
        base_score = sum(
            log10((count + 0.1) / (total + 0.1 * (len(train_counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                base_score,
            )
        )
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5])) for row in sort_nulls_first(expected)
    ]


@pytest.mark.parametrize("long_word_bytes", [2, 100])
def test_lattice_matches_brute_force_segmentation(monkeypatch, long_word_bytes):
    monkeypatch.setattr("skerry.llm.lattice.LONG_WORD_BYTES", long_word_bytes)
    word_counts = {b"abab": 2, b"": 3, b"b": 1, b"abababba": 5, b"aba": 1, b"ab" * 9: 2}
    lattice = Lattice(list(word_counts), PieceTrie(TINY_VOCABULARY.pieces))
    expected = [
        log10(reference_likelihood(word, TINY_VOCABULARY.probabilities))
        for word in word_counts
    ]
    np.testing.assert_allclose(
        lattice.log10_likelihoods(TINY_VOCABULARY.probabilities), expected
    )
    piece_counts = lattice.expected_uses(
        TINY_VOCABULARY.probabilities, np.array([*word_counts.values()])
    )
    np.testing.assert_allclose(piece_counts, reference_token_counts(word_counts))


@pytest.mark.parametrize("max_frequent_words", [0, 2, 100])
def test_model_fits_only_training_documents_regardless_of_broadcast_limit(
    spark, max_frequent_words
):
    records = [(1, "ab AB abab"), (2, "ab b"), (3, "bbb ab abab")]
    weights = reference_token_counts(
        Counter(tokens("ab ab abab") + tokens("ab b"))
    ) + TINY_VOCABULARY.probabilities * len(TINY_VOCABULARY.pieces)
    models = [weights / weights.sum(), TINY_VOCABULARY.probabilities]
    scored_df = score_likelihood(
        make_corpus(spark, records),
        TINY_VOCABULARY,
        col("doc_id") == 3,
        max_frequent_words=max_frequent_words,
    )
    expected = [
        (
            doc_id,
            *(
                sum(log10(reference_likelihood(word, model)) for word in tokens(text))
                for model in models
            ),
        )
        for doc_id, text in records
    ]
    np.testing.assert_allclose(
        rows(scored_df, "doc_id", "score", "vocabulary_score"), expected
    )


def test_sample_corpus_matches_reference_counts_and_likelihoods(spark, vocabulary):
    records = load_sample_records()
    actual = rows(
        likelihood_scores(spark, sample_dir("sf0.01")),
        *BASE_COLUMNS,
        "score",
        "vocabulary_score"
    )
    assert_base_matches(
        actual, records, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    weights = dict(zip(vocabulary.pieces, vocabulary.probabilities, strict=True))

    @cache
    def compute_likelihood(suffix):
        return (
            sum(
                weights.get(suffix[:n], 0) * compute_likelihood(suffix[n:])
                for n in range(1, len(suffix) + 1)
            )
            if suffix
            else 1
        )

    for (_, text), row in list(zip(sorted(records), actual, strict=True))[::20]:
        word_likelihoods = [
            compute_likelihood(b" " + word) if word else weights[b""]
            for word in tokens(text)
        ]
        assert row[-1] == pytest.approx(sum(map(log10, word_likelihoods)))
    assert sum(row[-2] for row in actual if row[1]) > 0.8 * sum(
        row[-1] for row in actual if row[1]
    )


def test_handles_edge_case_rows(spark, vocabulary):
    actual = rows(
        score_likelihood(make_edge_case_corpus(spark), vocabulary, col("doc_id") == 5),
        *BASE_COLUMNS,
        "score"
    )
    assert_base_matches(actual, EDGE_CASE_RECORDS, lambda doc_id: doc_id in (5, None))
    assert all(-np.inf < row[-1] < 0 for row in actual)


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_likelihood(
        make_corpus(spark, [(1, None)]), TINY_VOCABULARY, lit(True)
    )
    assert rows(scored_df) == [
        (
            1,
            True,
            1,
            0,
            0,
            0.0,
            pytest.approx(log10(1 / 30)),
            pytest.approx(log10(1 / 30)),
        )
    ]
    assert (
        rows(score_likelihood(make_corpus(spark, []), TINY_VOCABULARY, lit(False)))
        == []
    )
