"""Incrementally update token counts after edits without re-tokenizing whole documents.

Each text has a segment tree whose leaves are runs of whole pre-tokens and whose nodes store character and token sums.
A leaf ends only where whitespace follows a non-whitespace character. No pre-token of a byte-level or word-level BPE
spans such a boundary, so the leaf counts sum to the count for the full text. An edit re-encodes the leaves it overlaps,
with one character of context on either side, and updates the sums of their ancestors.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, sort_array, struct

from skerry.llm.batches import Batches, map_text_chunks
from skerry.llm.corpus import text_or_empty
from skerry.llm.tokens import load_encoder
from skerry.operators.execution import prevent_broadcast
from skerry.operators.key_filters import might_contain_key
from skerry.session import materialize

LEAF_CHARS = 256
TREES_SCHEMA = (
    "doc_id BIGINT, text STRING, chars ARRAY<INT>, tokens ARRAY<INT>, n_tokens BIGINT"
)
EDITED_TREES_SCHEMA = (
    f"{TREES_SCHEMA}, previous_tokens BIGINT, n_edits BIGINT, reencoded_chars BIGINT"
)


@dataclass
class TokenTree:
    """Segment tree of character and token counts. Node 1 is the root; node ``n`` has children ``2n`` and ``2n + 1``."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def from_leaves(cls, leaves: list[tuple[int, int]]) -> "TokenTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list,
            zip(
                *[(0, 0)] * width,
                *leaves,
                *[(0, 0)] * (width - len(leaves)),
                strict=True,
            ),
        )
        for node in range(width - 1, 0, -1):
            chars[node], tokens[node] = (
                chars[2 * node] + chars[2 * node + 1],
                tokens[2 * node] + tokens[2 * node + 1],
            )
        return cls(chars, tokens)

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``position``, clamped to the text bounds."""
        position = max(min(position, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node - self.width, start, start + self.chars[node]

    def replace(
        self, first: int, last: int, leaves: list[tuple[int, int]]
    ) -> "TokenTree":
        """Replace leaves ``first`` through ``last``, rebuilding the tree from its counts if the new ones do not fit."""
        padding = last - first + 1 - len(leaves)
        if padding < 0:
            old_leaves = list(
                zip(self.chars[self.width :], self.tokens[self.width :], strict=True)
            )
            return TokenTree.from_leaves(
                old_leaves[:first]
                + leaves
                + [leaf for leaf in old_leaves[last + 1 :] if leaf[0]]
            )
        for node, (chars, tokens) in enumerate(
            leaves + [(0, 0)] * padding, start=self.width + first
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2
        return self


@dataclass
class Region:
    """Edited leaves ``first`` through ``last``, with their original range ``[start, end)`` and their new ``text``."""

    first: int
    last: int
    start: int
    end: int
    text: str


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text at the first safe pre-token boundary after every ``leaf_chars`` characters."""
    return re.findall(rf"(?s).{{{leaf_chars},}}?(?<=\S)(?=[ \t\n\r])|.+", text)


def find_edited_regions(tree: TokenTree, text: str, edits: list[dict]) -> list[Region]:
    """Return the disjoint leaf ranges affected by the sorted edits, with their updated text."""
    regions: list[Region] = []
    prev_end = 0
    for edit in edits:
        start = min(max(edit["start"], prev_end), len(text))
        end = min(max(edit["end"], start), len(text))
        (first, region_start, _), (last, _, region_end) = tree.leaf_at(
            start - 1
        ), tree.leaf_at(end)
        if regions and first <= regions[-1].last:
            region = regions.pop()
            first = region.first
            region_start = region.start
            prefix = region.text[: len(region.text) - (region.end - start)]
        else:
            prefix = text[region_start:start]
        regions.append(
            Region(
                first,
                last,
                region_start,
                region_end,
                prefix + edit["replacement"] + text[end:region_end],
            )
        )
        prev_end = end
    return regions


def _measure_leaves(
    texts: list[str], tokenizer_file: str, leaf_chars: int
) -> list[list[tuple[int, int]]]:
    """Return the character and token counts of each text's leaves, encoding all leaves in one call."""
    leaves_by_text = [split_into_leaves(text, leaf_chars) for text in texts]
    token_counts = iter(
        load_encoder(tokenizer_file).count(list(chain.from_iterable(leaves_by_text)))
    )
    return [
        [(len(leaf), next(token_counts)) for leaf in leaves]
        for leaves in leaves_by_text
    ]


def _tree_columns(trees: list[TokenTree]) -> dict[str, pa.Array]:
    return {
        "chars": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "tokens": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
        "n_tokens": pa.array([tree.tokens[1] for tree in trees]),
    }


def _build_trees_batch(
    batch: pa.RecordBatch, tokenizer_file: str, leaf_chars: int
) -> Batches:
    trees = list(
        map(
            TokenTree.from_leaves,
            _measure_leaves(batch["text"].to_pylist(), tokenizer_file, leaf_chars),
        )
    )
    yield pa.record_batch(
        {"doc_id": batch["doc_id"], "text": batch["text"], **_tree_columns(trees)}
    )


def _apply_edits_batch(
    batch: pa.RecordBatch, tokenizer_file: str, leaf_chars: int
) -> Batches:
    rows = batch.to_pylist()
    trees = [TokenTree(row["chars"], row["tokens"]) for row in rows]
    regions_by_row = [
        find_edited_regions(tree, row["text"], row["edits"] or [])
        for tree, row in zip(trees, rows, strict=True)
    ]
    # Let a leaf double in size before splitting it, so that most edits do not require a tree rebuild.
    leaf_counts = iter(
        _measure_leaves(
            [region.text for region in chain(*regions_by_row)],
            tokenizer_file,
            2 * leaf_chars,
        )
    )
    texts = []
    for i, (row, regions) in enumerate(zip(rows, regions_by_row, strict=True)):
        reversed_parts, prefix_end = [], len(row["text"])
        for region, leaves in reversed(
            list(zip(regions, islice(leaf_counts, len(regions)), strict=True))
        ):
            trees[i] = trees[i].replace(region.first, region.last, leaves)
            reversed_parts += [row["text"][region.end : prefix_end], region.text]
            prefix_end = region.start
        texts.append(row["text"][:prefix_end] + "".join(reversed(reversed_parts)))
    metrics = {
        "previous_tokens": batch["n_tokens"],
        "n_edits": pa.array([len(row["edits"] or []) for row in rows]),
        "reencoded_chars": pa.array(
            [sum(len(region.text) for region in regions) for regions in regions_by_row]
        ),
    }
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts),
            **_tree_columns(trees),
            **metrics,
        }
    )


def build_token_trees(
    docs: DataFrame, tokenizer_file: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Build a token tree per input row, returning ``doc_id``, ``text``, ``chars``, ``tokens`` and ``n_tokens``.

    ``chars`` and ``tokens`` hold the tree. Null text is treated as empty and has no tokens. The result can be persisted
    and passed to ``apply_edits`` later.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_text_chunks(
        texts,
        partial(
            _build_trees_batch, tokenizer_file=tokenizer_file, leaf_chars=leaf_chars
        ),
        TREES_SCHEMA,
    )


def apply_bulk_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Variant of ``apply_edits`` for edits that affect most texts. Scans the trees once but shuffles all of them."""
    edit = struct(
        col("start"), col("end"), coalesce("replacement", lit("")).alias("replacement")
    )
    valid_edits = edits.filter(col("start").isNotNull() & col("end").isNotNull())
    edits_by_doc = valid_edits.groupBy("doc_id").agg(
        sort_array(collect_set(edit)).alias("edits")
    )
    stored_trees = trees.select("doc_id", "text", "chars", "tokens", "n_tokens")
    joined = stored_trees.join(
        prevent_broadcast(materialize(edits_by_doc)), "doc_id", "left"
    )
    return map_text_chunks(
        joined,
        partial(
            _apply_edits_batch, tokenizer_file=tokenizer_file, leaf_chars=leaf_chars
        ),
        EDITED_TREES_SCHEMA,
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply edits to the stored trees and texts, adding ``previous_tokens``, ``n_edits`` and ``reencoded_chars``.

    Rows without edits pass through without being shuffled or sent to Python workers.

    An edit substitutes its ``replacement`` for the zero-based character range ``[start, end)`` in the stored text of
    every row with its ``doc_id``. Out-of-range positions are clamped, and a null replacement deletes the range. Edits
    with a null position or a null or unknown ID are ignored, and identical edits are deduplicated. Edits are applied in
    order of start, end and replacement; an edit that overlaps an earlier one starts where the earlier one ended.
    """
    might_have_edits = might_contain_key(edits.select("doc_id").distinct())
    zero = lit(0).cast("long")
    edited = apply_bulk_edits(
        trees.filter(might_have_edits), edits, tokenizer_file, leaf_chars
    )
    default_metrics = {
        "previous_tokens": col("n_tokens"),
        "n_edits": zero,
        "reencoded_chars": zero,
    }
    return edited.union(
        trees.filter(~might_have_edits)
        .withColumns(default_metrics)
        .select(*edited.columns)
    )
