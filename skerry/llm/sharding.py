"""Partition documents into size-balanced shards of similar documents using a k-d tree over their metadata.

Each node is split along its widest dimension at the byte-weighted median, or at the corresponding quantile if it covers
an odd number of shards. All nodes of a level are split together. Exact medians are found by iterative histogram
refinement, which needs no sorting or shuffling of rows. Texts are shuffled once, to the task that writes their file.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from skerry.llm.corpus import array_literal, row_key, text_or_empty
from skerry.operators.execution import broadcast_if_small, evaluate_once, let
from skerry.session import materialize

ROW_OVERHEAD_BYTES = 8
# A key packs a coordinate, a text hash and an ID hash, each quantized to this many steps. The hashes break ties, so a
# skewed value (e.g. one shared by a third of the rows) can still be split, and identical texts stay adjacent.
QUANTIZATION_STEPS = 2**20
MAX_KEY = QUANTIZATION_STEPS**3
HISTOGRAM_BUCKETS = 4096
# A split point may shift by up to this fraction of a shard to keep identical texts together.
GROUP_TOLERANCE = 0.025


def estimate_row_bytes() -> Column:
    """Estimate a document's size as the UTF-8 byte length of its text plus a fixed overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


@dataclass
class KdTree:
    """Array-backed k-d tree.

    Node ``n`` routes a row to ``2n + 1`` if its key along ``axes[n]`` is at least ``cuts[n]``, and to ``2n`` otherwise.
    """

    shards: int
    axes: list[int] = field(default_factory=lambda: [0])
    cuts: list[int] = field(default_factory=lambda: [MAX_KEY])

    @property
    def depth(self) -> int:
        return len(self.cuts).bit_length() - 1

    def leaves(self) -> dict[int, range]:
        """Map each leaf node to the range of shards it covers."""
        level = [range(self.shards)]
        for _ in range(self.depth):
            level = [
                half
                for part in level
                for half in (part[: ceil(len(part) / 2)], part[ceil(len(part) / 2) :])
            ]
        return dict(enumerate(level, start=len(level)))

    def leaf(self, keys: Column) -> Column:
        """Return the leaf node for a row with the given keys."""
        axes = array_literal(self.axes, "ARRAY<INT>")
        cuts = array_literal(self.cuts, "ARRAY<BIGINT>")
        levels = array_repeat(lit(0), self.depth)
        return aggregate(
            levels,
            lit(1),
            lambda node, _: 2 * node + (keys[axes[node]] >= cuts[node]).cast("int"),
        )

    def shard(self, keys: Column) -> Column:
        """Return the shard for a row with the given keys. The tree must be fully built."""
        first_shards = [shards.start for shards in self.leaves().values()]
        return array_literal(first_shards, "ARRAY<INT>")[
            let(keys, self.leaf) - len(first_shards)
        ]


def _dimension_keys(docs: DataFrame, dimensions: Sequence[Column]) -> Column:
    """Return a row's key for each dimension. Numeric values are min-max scaled, and other values are hashed first."""
    numeric_flags = [
        isinstance(column.dataType, NumericType)
        for column in docs.select(*dimensions).schema
    ]
    values = [
        (
            when(F.abs(value.cast("double")) < float("inf"), value.cast("double") / 2)
            if is_numeric
            else when(value.isNotNull(), xxhash64(value).cast("double"))
        )
        for value, is_numeric in zip(dimensions, numeric_flags, strict=True)
    ]
    ranges = docs.agg(*(array(F.min(value), F.max(value)) for value in values)).first()
    tiebreaker = pmod(
        xxhash64(text_or_empty()), lit(QUANTIZATION_STEPS)
    ) * QUANTIZATION_STEPS + pmod(xxhash64("doc_id"), lit(QUANTIZATION_STEPS))
    scaled_values = [
        coalesce((value - low) / (high - low), lit(0.0)) if low != high else lit(0.0)
        for value, (low, high) in zip(values, ranges, strict=True)
    ]
    return array(
        *(
            floor(scaled * (QUANTIZATION_STEPS - 1)) * QUANTIZATION_STEPS**2
            + tiebreaker
            for scaled in scaled_values
        )
    )


def _find_weighted_splits(
    points: DataFrame, searches: list[dict], tolerance_bytes: float
) -> dict[int, int]:
    """For each search, find the split key that puts as close to ``wanted`` bytes of its node as possible below it.

    Each pass sums bytes into ``HISTOGRAM_BUCKETS`` buckets between ``low`` and ``high``, then narrows the search to the
    bucket containing the target. Only one row per node is collected. Buckets hold whole groups of identical texts, and
    a group is split only if both of its boundaries miss the target by more than ``tolerance_bytes``.
    """
    split_keys = {}
    search_schema = "ARRAY<STRUCT<node: INT, axis: INT, low: BIGINT, high: BIGINT, wanted: BIGINT, unit: BIGINT>>"
    key = col("keys")[col("axis")]
    bucket = expr(
        f"(keys[axis] div unit - low div unit) div ((high div unit - low div unit) div {HISTOGRAM_BUCKETS} + 1)"
    )
    window_spec = Window.partitionBy("node").orderBy("bucket")
    while searches:
        active_nodes = points.sparkSession.range(1, numPartitions=1).select(
            inline(array_literal(searches, search_schema))
        )
        in_range = points.join(broadcast(active_nodes), "node").filter(
            key.between(col("low"), col("high"))
        )
        histogram = in_range.groupBy(
            "node", "axis", "wanted", "unit", bucket.alias("bucket")
        ).agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.sum("size").alias("size"),
        )
        histogram = histogram.withColumn(
            "wanted", col("wanted") - F.sum("size").over(window_spec) + col("size")
        )
        searches = []
        for row in histogram.filter(
            (col("wanted") >= 0) & (col("wanted") < col("size"))
        ).collect():
            if row.low // row.unit < row.high // row.unit:
                searches.append(row.asDict())
            elif (
                row.low < row.high
                and min(row.wanted, row.size - row.wanted) > tolerance_bytes
            ):
                searches.append(row.asDict() | {"unit": 1})
            else:
                split_keys[row.node] = (
                    row.high + 1 if 2 * row.wanted > row.size else row.low
                )
    return split_keys


def build_kd_tree(points: DataFrame, shards: int, n_dimensions: int) -> KdTree:
    """Build a tree that partitions rows with ``keys`` and ``size`` columns into shards of nearly equal size.

    Splits target multiples of the global mean shard size, so the error of an uneven split does not accumulate at
    deeper levels.
    """
    tree = KdTree(shards)
    extents = array(
        *(
            array(F.min(col("keys")[n]), F.max(col("keys")[n]))
            for n in range(n_dimensions)
        )
    )
    while 2**tree.depth < shards:
        leaves = tree.leaves()
        routed = evaluate_once(points, "node", tree.leaf(col("keys")))
        node_stats = sorted(
            routed.groupBy("node").agg(F.sum("size"), extents).collect()
        )
        total_bytes, byte_offset, searches = (
            sum(size for _, size, _ in node_stats),
            0,
            [],
        )
        for node, size, bounds in node_stats:
            if len(leaves[node]) > 1:
                axis = max(
                    range(n_dimensions),
                    key=[
                        high // QUANTIZATION_STEPS**2 - low // QUANTIZATION_STEPS**2
                        for low, high in bounds
                    ].__getitem__,
                )
                left_bytes = (
                    total_bytes * leaves[node][ceil(len(leaves[node]) / 2)] // shards
                    - byte_offset
                )
                (low, high), left_bytes = bounds[axis], min(
                    max(left_bytes, 0), size - 1
                )
                searches.append(
                    dict(
                        node=node,
                        axis=axis,
                        low=low,
                        high=high,
                        wanted=left_bytes,
                        unit=QUANTIZATION_STEPS,
                    )
                )
            byte_offset += size
        axes = {search["node"]: search["axis"] for search in searches}
        split_keys = _find_weighted_splits(
            routed, searches, GROUP_TOLERANCE * total_bytes / shards
        )
        tree.axes += [axes.get(node, 0) for node in leaves]
        tree.cuts += [split_keys.get(node, MAX_KEY) for node in leaves]
    return tree


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int = 2**30,
    file_bytes: int = 2**27,
) -> DataFrame:
    """Write the documents to ``shard=<n>`` partitions under a new path and read them back with ``read_shards``.

    If ``shards`` is omitted, the shard count is derived from ``target_bytes``. Each shard is written as files of about
    ``file_bytes``, one task per file. A shard boundary deviates from its target by at most half the largest document,
    or by ``GROUP_TOLERANCE``.

    Null and non-finite values map to the low end of their dimension. Identical texts with equal dimension values share
    a shard unless that would exceed the tolerance, and always do if they also share an ID. Some shards are empty when
    there are fewer documents than shards. All columns are preserved, but ``shard`` and ``slot`` are overwritten.
    """
    if not dimensions or (shards is not None and shards < 1):
        raise ValueError("There must be at least one dimension and one shard")
    keys = _dimension_keys(docs, dimensions)
    points = materialize(
        docs.select(keys.alias("keys"), estimate_row_bytes().alias("size"))
    )
    total_bytes = points.agg(F.sum("size")).first()[0] or 1
    tree = build_kd_tree(
        points, shards or ceil(total_bytes / target_bytes), len(dimensions)
    )

    files_per_shard = ceil(total_bytes / tree.shards / file_bytes)
    partition_id = col("shard") * files_per_shard + pmod(
        F.hash(row_key()), lit(files_per_shard)
    )
    routed = docs.withColumn("shard", tree.shard(keys)).drop("slot")
    partitioned = routed.repartitionById(
        tree.shards * files_per_shard, partition_id
    ).sortWithinPartitions("shard", "doc_id", "text")
    partitioned.write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, routed.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read documents with their ``shard`` and ``slot``, the zero-based row index in the shard in file name order."""
    scan = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    metadata = scan.metadataColumn("_metadata")
    rows = scan.select(
        struct("*").alias("row"),
        "shard",
        metadata.file_name.alias("file"),
        metadata.row_index.alias("n"),
    )
    row_offset = F.sum("count").over(Window.partitionBy("shard").orderBy("file")) - col(
        "count"
    )
    offsets = (
        rows.groupBy("shard", "file")
        .count()
        .select("shard", "file", row_offset.alias("before"))
    )
    joined = rows.join(broadcast_if_small(offsets), ["shard", "file"])
    return joined.select("row.*", (col("before") + col("n")).alias("slot"))
