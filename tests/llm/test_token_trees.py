import random

import pytest

from skerry.llm.corpus import tokenizer_path
from skerry.llm.queries import TOKENIZER
from skerry.llm.token_trees import apply_edits, build_token_trees
from tests.llm.corpora import (
    EDGE_CASE_RECORDS,
    make_corpus,
    reference_apply_edits,
    make_edge_case_corpus,
    make_reference_tokenizer,
)
from tests.support import sort_nulls_first, rows, collect_shuffle_metrics, table

EDITS_SCHEMA = "doc_id BIGINT, start BIGINT, end BIGINT, replacement STRING"


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_stay_exact_across_multiple_revisions(spark, name):
    rng = random.Random(9)
    path = tokenizer_path(name)
    tokenize = make_reference_tokenizer(name)

    def random_text(max_parts):
        parts = [
            "the",
            "ing",
            "It",
            "'s",
            "'",
            "12",
            ".",
            "é",
            "́",
            "😀",
            " ",
            " ",
            " ",
            "\n",
            " ",
        ]
        return "".join(rng.choices(parts, k=rng.randrange(max_parts)))

    def random_edit(text):
        start = rng.randint(-2, len(text) + 2)
        return (
            start,
            start + rng.choice([-1, 0, 1, 2, 9, 70]),
            random_text(rng.choice([1, 3, 30])),
        )

    texts = {doc_id: random_text(90) for doc_id in range(300)}
    trees_df = build_token_trees(make_corpus(spark, texts.items()), path, leaf_chars=5)
    for _ in range(3):
        edits = {
            doc_id: [random_edit(text) for _ in range(rng.randrange(5))]
            for doc_id, text in texts.items()
        }
        texts = {
            doc_id: reference_apply_edits(text, edits[doc_id])
            for doc_id, text in texts.items()
        }
        edits_df = table(
            spark,
            EDITS_SCHEMA,
            [
                (doc_id, *edit)
                for doc_id, doc_edits in edits.items()
                for edit in doc_edits
            ],
        )
        trees_df = apply_edits(trees_df, edits_df, path, leaf_chars=5).checkpoint()
        actual = rows(trees_df, "doc_id", "text", "n_tokens", "chars", "tokens")
        assert [row[:3] for row in actual] == [
            (doc_id, text, len(tokenize(text))) for doc_id, text in texts.items()
        ]
        for _, text, _, *segment_trees in actual:
            assert segment_trees[0][1] == len(text)
            assert all(
                tree[n] == tree[2 * n] + tree[2 * n + 1]
                for tree in segment_trees
                for n in range(1, len(tree) // 2)
            )


def test_handles_edge_case_rows_and_edits_with_bounded_reencoding(spark):
    path = tokenizer_path(TOKENIZER)
    tokenize = make_reference_tokenizer(TOKENIZER)
    effective_edits = {
        1: [(5, 9, "now some")],
        4: [(0, 3, "")],
        5: [(7, 7, "x")],
        7: [(200_000, 200_010, "middle")],
    }
    edit_log = [
        (1, 5, 9, "now some"),
        (4, 0, 3, None),
        (5, 7, 7, "x"),
        (5, 7, 7, "x"),
        (7, 200_000, 200_010, "middle"),
    ]
    invalid_edits = [
        (None, 0, 1, "a"),
        (99, 0, 1, "a"),
        (8, None, 1, "a"),
        (8, 0, None, "a"),
    ]
    edited_df = apply_edits(
        build_token_trees(make_edge_case_corpus(spark), path),
        table(spark, EDITS_SCHEMA, edit_log + invalid_edits),
        path,
    )
    actual = rows(
        edited_df,
        "doc_id",
        "text",
        "previous_tokens",
        "n_tokens",
        "n_edits",
        "reencoded_chars",
    )
    texts = [
        (
            doc_id,
            text,
            reference_apply_edits(text or "", effective_edits.get(doc_id, [])),
        )
        for doc_id, text in EDGE_CASE_RECORDS
    ]
    expected = [
        (doc_id, new, len(tokenize(old)), len(tokenize(new)), doc_id in effective_edits)
        for doc_id, old, new in texts
    ]
    assert [row[:-1] for row in actual] == sort_nulls_first(expected)
    assert all(
        reencoded_chars <= 600 * n_edits for *_, n_edits, reencoded_chars in actual
    )


def test_unedited_documents_bypass_shuffle_and_python_udf(spark, out):
    path = tokenizer_path(TOKENIZER)
    build_token_trees(
        make_corpus(spark, [(n, "a b") for n in range(500)]), path
    ).write.parquet(out)
    edited_df = apply_edits(
        spark.read.parquet(out), table(spark, EDITS_SCHEMA, [(7, 0, 0, "c ")]), path
    )
    assert collect_shuffle_metrics(edited_df, "shuffleRecordsWritten") == [1, 1]
    _, passthrough_plan = (
        edited_df._jdf.queryExecution().optimizedPlan().toString().split("\n+- ")
    )
    assert "Arrow" not in passthrough_plan and "parquet" in passthrough_plan
    assert rows(edited_df, "doc_id", "n_tokens") == [
        (n, 2 + (n == 7)) for n in range(500)
    ]


def test_handles_empty_inputs(spark):
    path = tokenizer_path(TOKENIZER)
    empty_edits_df = table(spark, EDITS_SCHEMA, [])
    assert (
        rows(
            apply_edits(
                build_token_trees(make_corpus(spark, []), path), empty_edits_df, path
            )
        )
        == []
    )
    unchanged_df = apply_edits(
        build_token_trees(make_corpus(spark, [(1, "a b")]), path), empty_edits_df, path
    )
    assert rows(unchanged_df, "text", "n_tokens", "reencoded_chars") == [("a b", 2, 0)]
