"""Build a trie of conversation prefixes to find shared turns and estimate the savings from prefix caching.

1. Turns are reduced to 128-bit hashes map-side, so no text is shuffled. Each conversation becomes a path of prefix
   hashes, and identical paths are deduplicated.
2. Nodes shared by many distinct paths form the *trunk*. Paths are partitioned by their first non-trunk node, so each
   task receives complete *branches* with a bounded number of paths, however skewed the first turns are.
3. Each task inserts its paths into a z-fast trie, expands its edges and aggregates over subtrees. This gives final
   values for branch nodes and partial aggregates for trunk nodes, which one further aggregation merges.

Very long conversations are split into blocks, each a path that starts at the previous block's last node. A full block
is always followed by another, possibly empty, so that both blocks see all conversations through the boundary node.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    first,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skerry.functions.aggregates import collect_ordered
from skerry.llm.batches import (
    Batches,
    map_batches,
    run_bounds,
    sizes_to_offsets,
    rebatch_by_key,
)
from skerry.llm.conversations import (
    BLOCK_TURNS,
    compute_ordered_digests,
    group_turns_into_blocks,
)
from skerry.llm.joins import salted_join
from skerry.llm.zfast import NONE, Expansion, ZFastTrie
from skerry.operators.execution import prevent_broadcast
from skerry.operators.reshape import union_by_name
from skerry.session import materialize

HASH_FIELDS = ("high", "low")
NODE_TYPE = "STRUCT<high: BIGINT, low: BIGINT>"
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PARTIAL_NODES_SCHEMA = f"node {NODE_TYPE}, parent {NODE_TYPE}, " + ", ".join(
    f"{name} BIGINT"
    for name in ("block", "depth", "conv_id", "parent_conv_id", *SUM_COLUMNS)
)
# Ids of the conversations ending at a node are collected in buckets spanning at most 2**ID_BITS_PER_PIECE ids.
ID_BITS_PER_PIECE = 14


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and the ``ends`` mapping from each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def _extend_prefix_hash(prefix: Column, turn: Column) -> Column:
    """XOR a turn's hash into the prefix hash. Each turn hash already encodes the turn's depth."""
    return struct(
        *(prefix[field].bitwiseXOR(turn[field]).alias(field) for field in HASH_FIELDS),
        turn["size"].alias("size"),
    )


def _node_key(step: Column) -> Column:
    return struct(*(step[field].alias(field) for field in HASH_FIELDS)).alias("node")


def _segments(
    turns: DataFrame, conv_ids: DataFrame | None, size: Column, block_turns: int
) -> DataFrame:
    """Return one row per conversation block, with ``steps`` holding each prefix's hash and its last turn's size."""
    content_cols = [coalesce(name, lit("")) for name in ("role", "text")]
    hash_cols = [
        xxhash64(lit(field), *content_cols).alias(field) for field in HASH_FIELDS
    ]
    size_col = coalesce(size.cast("long"), lit(0)).alias("size")
    hashed_turns = turns.select(
        col("conv_id").cast("long"), "turn", *hash_cols, size_col
    ).filter("conv_id IS NOT NULL")
    is_full_block = F.size("turns") == block_turns
    with_empty_block = when(
        is_full_block & (col("block") + 1 == col("n_blocks")), array("turns", array())
    )
    blocks = group_turns_into_blocks(materialize(hashed_turns), block_turns)
    blocks = blocks.select(
        "conv_id",
        "block",
        posexplode(with_empty_block.otherwise(array("turns"))).alias("added", "turns"),
    )
    blocks = blocks.withColumn("block", col("block") + col("added"))

    def hash_with_depth(turn: Column, index: Column) -> Column:
        depth = col("block") * block_turns + index
        return struct(
            *(xxhash64(turn[field], depth).alias(field) for field in HASH_FIELDS),
            turn["size"].alias("size"),
        )

    zero = lit(0).cast("long")
    root_step = struct(*(zero.alias(name) for name in (*HASH_FIELDS, "size")))
    blocks = blocks.withColumn("turns", transform("turns", hash_with_depth))
    blocks = blocks.withColumn(
        "whole", aggregate("turns", root_step, _extend_prefix_hash)
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_hash = (
        coalesce(bit_xor(f"whole.{field}").over(preceding_window), zero).alias(field)
        for field in HASH_FIELDS
    )
    blocks = blocks.withColumn("start", struct(*start_hash, zero.alias("size")))
    steps = aggregate(
        "turns",
        array("start"),
        lambda acc, turn: array_append(
            acc, _extend_prefix_hash(element_at(acc, -1), turn)
        ),
    )
    segments = blocks.select(
        "conv_id", "block", is_full_block.alias("continues"), steps.alias("steps")
    )
    if conv_ids is None:
        return materialize(segments)
    distinct_ids = conv_ids.select(col("conv_id").cast("long")).dropna().distinct()
    empty_conv_defaults = {
        "block": zero,
        "continues": lit(False),
        "steps": array(root_step),
    }
    all_segments = segments.join(distinct_ids, "conv_id", "full")
    return materialize(
        all_segments.withColumns(
            {name: coalesce(name, value) for name, value in empty_conv_defaults.items()}
        )
    )


def _assign_branches(segments: DataFrame, branch_paths: int) -> DataFrame:
    """Deduplicate paths and add each one's ``branch`` key and ``owners``, the minimum ``conv_id`` per trunk node."""
    paths = segments.groupBy(
        _node_key(element_at("steps", -1))
        .withField("block", col("block"))
        .alias("path")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("block", "steps")),
        F.max("continues").alias("continues"),
        *(F.sum(name).alias(name) for name in ("leaves_below", "saved_below")),
    )
    paths = materialize(paths)
    path_steps = paths.select(
        "path", "conv_id", posexplode("steps").alias("depth", "step")
    )
    path_steps = path_steps.withColumn(
        "step", struct("depth", *(f"step.{field}" for field in HASH_FIELDS))
    )
    node_stats = path_steps.groupBy("step").agg(
        F.min("conv_id").alias("owner"), count("*").alias("count")
    )
    trunk_steps = salted_join(
        path_steps.drop("conv_id"),
        node_stats.filter(col("count") > branch_paths),
        "step",
    )
    with_owners = paths.join(
        trunk_steps.groupBy("path").agg(
            collect_ordered("depth", "owner").alias("owners")
        ),
        "path",
        "left",
    )
    with_owners = with_owners.withColumn("owners", coalesce("owners", array()))
    return with_owners.withColumn(
        "branch", coalesce(get("steps", F.size("owners"))["high"], "path.high")
    ).drop("path")


def _aggregate_subtrees(
    tree: Expansion, combine: np.ufunc, values: np.ndarray
) -> np.ndarray:
    """Aggregate ``values`` over each node's subtree, bottom-up and in place."""
    order = np.argsort(-tree.depth, kind="stable")
    for level in np.split(order, run_bounds(tree.depth[order])[1:-1])[:-1]:
        combine.at(values, tree.parent[level], values[level])
    return values


def _build_partial_nodes(paths: pa.RecordBatch) -> pa.RecordBatch:
    """Compute partial node aggregates for a batch of complete branches.

    To avoid double counting, a node is counted only in the batch that contains its minimum ``conv_id``.
    """

    def get_column(name: str) -> np.ndarray:
        return paths[name].to_numpy(zero_copy_only=False)

    def scatter_to_end_nodes(name: str, fill_value: int = 0) -> np.ndarray:
        values = np.full(len(tree.depth), fill_value)
        values[tree.ends] = get_column(name)
        return values

    steps = paths["steps"].flatten()
    path_offsets = sizes_to_offsets(paths["steps"].value_lengths().to_numpy())
    hashes = np.column_stack([steps.field(field).to_numpy() for field in HASH_FIELDS])
    trie = ZFastTrie(hashes.view("S16").ravel(), path_offsets)
    trie.insert(np.arange(len(paths)))
    tree = trie.expand()

    conv_counts = _aggregate_subtrees(tree, np.add, scatter_to_end_nodes("copies"))
    local_min_ids = _aggregate_subtrees(
        tree, np.minimum, scatter_to_end_nodes("conv_id", np.iinfo(np.int64).max)
    )
    trunk_offsets = sizes_to_offsets(paths["owners"].value_lengths().to_numpy())
    in_trunk = tree.depth < np.diff(trunk_offsets)[tree.path]
    owner_ids = local_min_ids.copy()
    owner_ids[in_trunk] = (
        paths["owners"]
        .flatten()
        .to_numpy()[(trunk_offsets[tree.path] + tree.depth)[in_trunk]]
    )
    is_owned = owner_ids == local_min_ids
    is_root = tree.parent == NONE
    step_indices = path_offsets[tree.path] + tree.depth
    child_counts = np.bincount(
        tree.parent[is_owned & ~is_root], minlength=len(owner_ids)
    )
    is_leaf = (child_counts == 0) & ~in_trunk & (scatter_to_end_nodes("continues") == 0)
    saved_tokens = (conv_counts - is_owned) * steps.field("size").to_numpy()[
        step_indices
    ]
    nodes = pa.StructArray.from_arrays(list(hashes[step_indices].T), HASH_FIELDS)
    return pa.record_batch(
        {
            "node": nodes,
            "parent": nodes.take(pa.array(tree.parent, mask=is_root)),
            "block": get_column("block")[tree.path],
            "depth": tree.depth,
            "conv_id": owner_ids,
            "parent_conv_id": pa.array(owner_ids[tree.parent], mask=is_root),
            "n_convs": conv_counts,
            "n_children": child_counts,
            "n_leaves": _aggregate_subtrees(
                tree, np.add, is_leaf + scatter_to_end_nodes("leaves_below")
            ),
            "saved_tokens": _aggregate_subtrees(
                tree, np.add, saved_tokens + scatter_to_end_nodes("saved_below")
            ),
        }
    )


def _build_branches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        _build_partial_nodes(paths)
        for paths in rebatch_by_key(batches, "branch")
        if len(paths)
    )


def _compute_partial_nodes(segments: DataFrame, branch_paths: int) -> DataFrame:
    paths = (
        _assign_branches(segments, branch_paths)
        .repartition("branch")
        .sortWithinPartitions("branch")
    )
    return map_batches(paths, _build_branches, PARTIAL_NODES_SCHEMA)


def _add_later_block_totals(segments: DataFrame, branch_paths: int) -> DataFrame:
    """Propagate each later block's leaf count and savings to the earlier blocks of one representative conversation."""
    total_columns = {"leaves_below": "n_leaves", "saved_below": "saved_tokens"}
    with_zero_totals = segments.withColumns(
        dict.fromkeys(total_columns, lit(0).cast("long"))
    )
    if segments.filter("continues").isEmpty():
        return with_zero_totals
    block_roots = _compute_partial_nodes(
        with_zero_totals.filter(col("block") > 0), branch_paths
    ).filter(col("depth") == 0)
    block_roots = block_roots.groupBy("conv_id", (col("block") - 1).alias("block"))
    block_roots = block_roots.agg(
        *(F.sum(source).alias(source) for source in total_columns.values())
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(desc("block"))
    running_totals = {
        name: coalesce(F.sum(source).over(reverse_window), lit(0))
        for name, source in total_columns.items()
    }
    non_final_blocks = (
        segments.filter("continues")
        .join(block_roots, ["conv_id", "block"], "left")
        .withColumns(running_totals)
    )
    return union_by_name(
        [
            with_zero_totals.filter("NOT continues"),
            non_final_blocks.select(*with_zero_totals.columns),
        ]
    )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Column | None = None,
    branch_paths: int = 128,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix.

    ``turns`` must have an integer ``conv_id``, ``turn``, ``role`` and ``text``. Each node has its hash (``node``), its
    ``parent`` hash, its ``depth``, the minimum ``conv_id`` sharing the prefix, ``parent_conv_id``, the number of
    conversations sharing the prefix (``n_convs``) and ``n_children``. ``n_leaves`` and ``saved_tokens`` are subtree
    totals, where each node saves the size of its last turn times ``n_convs - 1``.

    ``size`` is an expression evaluated per turn and defaults to the text's UTF-8 byte length. ``conv_ids`` may include
    conversations with no turns, which end at the root. ``branch_paths`` and ``block_turns`` limit per-task memory and
    do not affect the results.

    A null role or text is treated as empty, and text is hashed without truncation. Turns are ordered by ``turn``, nulls
    first, with ties broken by hash so the order is consistent across conversations. Duplicate rows count as repeated
    turns. Rows with a null ``conv_id`` are dropped, as are extra columns. With no conversations, the trie has no nodes,
    not even a root.
    """
    if branch_paths < 1:
        raise ValueError("A branch must hold at least one path")
    segments = _segments(
        turns, conv_ids, octet_length("text") if size is None else size, block_turns
    )
    partial_nodes = _compute_partial_nodes(
        _add_later_block_totals(segments, branch_paths), branch_paths
    )
    # A later block's root is also the previous block's last node, which already has every total except n_children.
    include_in_totals = (col("block") == 0) | (col("depth") > 0)
    nodes = partial_nodes.groupBy("node").agg(
        *(F.min(f"parent.{field}").alias(field) for field in HASH_FIELDS),
        F.min("conv_id").alias("conv_id"),
        F.min(col("block") * block_turns + col("depth")).alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *(
            F.sum(
                name if name == "n_children" else when(include_in_totals, col(name))
            ).alias(name)
            for name in SUM_COLUMNS
        ),
    )
    nodes = nodes.withColumn(
        "parent", when(col("depth") > 0, struct(*HASH_FIELDS))
    ).drop(*HASH_FIELDS)
    return PrefixTrie(
        nodes,
        segments.filter("NOT continues").select(
            "conv_id", _node_key(element_at("steps", -1))
        ),
    )


def describe_nodes(trie: PrefixTrie) -> DataFrame:
    """Return the nodes without their hash columns, adding ``ends_sha256``.

    ``ends_sha256`` is the SHA-256 of the sorted, comma-separated ids of the conversations that end at the node.
    """
    id_buckets = trie.ends.groupBy(
        "node", shiftright("conv_id", ID_BITS_PER_PIECE).alias("piece")
    )
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("ARRAY<STRING>"), ","
    )
    digests = compute_ordered_digests(
        id_buckets.agg(joined_ids.alias("ends_sha256")),
        "node",
        "piece",
        ["ends_sha256"],
        separator=",",
    )
    with_digests = trie.nodes.join(prevent_broadcast(digests), "node", "left").drop(
        "node", "parent"
    )
    return with_digests.withColumn(
        "ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256))
    )
