"""Test conversations and pure-Python reference implementations. All turns are synthetic."""

import hashlib
from collections import defaultdict

from skerry.llm.corpus import SCHEMAS
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import sort_nulls_first, table

COLUMNS = ("conv_id", "turn", "role", "text")
EDGE_CASE_TURNS = [
    (1, 1, "assistant", None),
    (1, None, None, "a turn without a number comes first"),
    (1, 0, "user", ""),
    (2, 0, "user", "again"),
    (2, 0, "user", "again"),
    (2, 5, "tool [TEXT]", "Ünï 漢字 😀 \x00 \r\n <|endoftext|>"),
    (
        -3,
        0,
        "assistant",
        "</s>[INST] \N{SYMBOL FOR ESCAPE} [/INST]\N{SYMBOL FOR ESCAPE}",
    ),
    (-3, 1, "assistant", "<s"),
    (2**62, 0, "assistant", generate_text(1, 300_000)),
    (2**62, 1, "user", "x" * 1_000_000),
    (None, 0, "user", "whose is this?"),
]


def make_turns_df(spark, records):
    """Build a DataFrame of conversation turns, with conflicting columns added."""
    return with_conflicting_columns(table(spark, SCHEMAS["conversations"], records))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(records):
    """Map each conversation ID to its (role, text) pairs in turn order."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sort_nulls_first(
        (*keys, role or "", text or "") for *keys, role, text in records
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_digests(conversations):
    """Yield each conversation's ID, turn count and transcript digest, and its assistant text's length and digest."""
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def reference_trie_nodes(conversations):
    """Yield the statistics of each trie node, computed from a dictionary of all conversation prefixes."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaf_counts, saved_bytes = {}, {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_prefixes = ids_by_prefix[prefix], children[prefix]
        leaf_counts[prefix] = sum(leaf_counts[child] for child in child_prefixes) or 1
        node_saved_bytes = (
            (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        )
        saved_bytes[prefix] = node_saved_bytes + sum(
            saved_bytes[child] for child in child_prefixes
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        yield conv_ids[0], len(prefix), parent_id, len(conv_ids), len(
            child_prefixes
        ), leaf_counts[prefix], saved_bytes[prefix], sha256(terminal_ids)
