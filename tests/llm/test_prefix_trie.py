"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skerry.llm.batches import sizes_to_offsets
from skerry.llm.prefix_trie import build_prefix_trie, describe_nodes
from skerry.llm.queries import prefix_report
from skerry.llm.zfast import NONE, ZFastTrie, two_fattest
from tests.llm.corpora import load_sample_records
from tests.llm.dialogues import (
    COLUMNS,
    EDGE_CASE_TURNS,
    group_by_conversation,
    reference_trie_nodes,
    sha256,
    make_turns_df,
)
from tests.support import sort_nulls_first, rows, sample_dir, table


def build_trie(words):
    prefix_hashes = [
        hashlib.md5(word[:n].encode()).digest()
        for word in words
        for n in range(len(word) + 1)
    ]
    return ZFastTrie(
        np.array(prefix_hashes, "S16"),
        sizes_to_offsets([len(word) + 1 for word in words]),
    )


def test_two_fattest_returns_number_with_most_trailing_zeros():
    low, high = np.array([(a, b) for b in range(70) for a in range(b)]).T
    expected = [
        max(range(a + 1, b + 1), key=lambda n: n & -n)
        for a, b in zip(low, high, strict=True)
    ]
    assert two_fattest(low, high).tolist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "aaaaaaa"]), max_size=7).map("".join),
        min_size=2,
        max_size=24,
    )
)
def test_exit_depths_and_nodes_match_brute_force_prefixes(words):
    trie, half = build_trie(words), len(words) // 2
    trie.insert(np.arange(half))
    _, lcp_lengths = trie.exits(np.arange(len(words)))
    assert lcp_lengths.tolist() == [
        max(len(commonprefix([word, inserted])) for inserted in words[:half])
        for word in words
    ]

    trie.insert(np.arange(half, len(words)))
    common_prefixes = {
        "",
        *(commonprefix([left, right]) for left in words for right in words),
    }
    assert sorted(
        words[path][:depth] for path, depth in zip(trie.path, trie.depth, strict=True)
    ) == sorted(common_prefixes)
    tree = trie.expand()
    node_prefixes = [
        words[path][:depth] for path, depth in zip(tree.path, tree.depth, strict=True)
    ]
    assert sorted(node_prefixes) == sorted(
        {word[:n] for word in words for n in range(len(word) + 1)}
    )
    assert [node_prefixes[end] for end in tree.ends] == words
    assert all(
        node_prefixes[parent] == prefix[:-1] if prefix else parent == NONE
        for prefix, parent in zip(node_prefixes, tree.parent, strict=True)
    )


def test_search_and_batch_insert_lookups_are_logarithmic_on_skewed_trie(monkeypatch):
    words = ["a" * n + "b" for n in range(500)]
    trie = build_trie(words)
    lookups = []
    original_look_up = ZFastTrie._look_up
    monkeypatch.setattr(
        ZFastTrie,
        "_look_up",
        lambda *args: lookups.append(1) or original_look_up(*args),
    )
    trie.insert(np.arange(len(words)))
    assert len(lookups) < 200
    lookups.clear()
    trie.exits(np.arange(len(words)))
    assert len(lookups) <= 10


def test_sample_conversations_match_reference_trie(spark):
    expected = reference_trie_nodes(
        group_by_conversation(load_sample_records("conversations", COLUMNS))
    )
    assert rows(prefix_report(spark, sample_dir("sf0.01"))) == sort_nulls_first(
        expected
    )


@pytest.mark.parametrize(
    "limits", [{}, {"branch_paths": 1}, {"branch_paths": 3, "block_turns": 2}]
)
def test_result_is_independent_of_branch_and_block_limits(spark, limits):
    rng = random.Random(12)
    conversations = {
        conv_id: [
            (rng.choice("uuua"), rng.choice(["é", "é", "é", "hi", ""]))
            for _ in range(rng.randrange(10))
        ]
        for conv_id in rng.sample(range(-40_000, 40_000), 600)
    }
    records = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = table(
        spark, "conv_id BIGINT", [(conv_id,) for conv_id in conversations]
    )
    trie = build_prefix_trie(
        make_turns_df(spark, records).repartition(4), conv_ids_df, **limits
    )
    original_batch_size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        assert rows(describe_nodes(trie)) == sort_nulls_first(
            reference_trie_nodes(conversations)
        )
    finally:
        spark.conf.set(
            "spark.sql.execution.arrow.maxRecordsPerBatch", original_batch_size
        )


def test_handles_edge_case_rows(spark):
    records = (
        EDGE_CASE_TURNS
        + [(conv_id + 10, *rest) for conv_id, *rest in EDGE_CASE_TURNS[:-2]]
        + [(11, 2, "", None)]
    )
    expected = reference_trie_nodes(
        group_by_conversation(record for record in records if record[0] is not None)
    )
    assert rows(
        describe_nodes(build_prefix_trie(make_turns_df(spark, records)))
    ) == sort_nulls_first(expected)


def test_tied_turns_sort_deterministically_and_nodes_join_to_parents_and_conversations(
    spark,
):
    records = [
        (1, 0, "u", "x"),
        (1, 0, "u", "y"),
        (2, 7, "u", "y"),
        (2, 7, "u", "x"),
        (3, 0, "ux", ""),
    ]
    nodes_df, ends_df = build_prefix_trie(make_turns_df(spark, records), size=lit(10))
    assert rows(
        ends_df.join(nodes_df.drop("conv_id"), "node"),
        "conv_id",
        "depth",
        "saved_tokens",
    ) == [(1, 2, 10), (2, 2, 10), (3, 1, 0)]
    parents_df = nodes_df.select("node", "saved_tokens").toDF("parent", "saved_above")
    assert rows(
        nodes_df.join(parents_df, "parent"), "conv_id", "depth", "saved_above"
    ) == [(1, 1, 20), (1, 2, 20), (3, 1, 20)]


def test_empty_input_has_no_root_unless_conversation_ids_are_provided(spark):
    assert rows(describe_nodes(build_prefix_trie(make_turns_df(spark, [])))) == []
    trie = build_prefix_trie(
        make_turns_df(spark, []),
        table(spark, "conv_id INT", [(10,), (9,), (9,), (None,)]),
    )
    assert rows(describe_nodes(trie)) == [(9, 0, None, 2, 0, 1, 0, sha256("9,10"))]
