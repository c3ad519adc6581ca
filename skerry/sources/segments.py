"""Segment directories of an append-only table, and compaction of small segments.

``load=7`` holds one load, and ``load=1-16`` all committed loads in that range. A compacted segment supersedes those in
its range as soon as its commit marker exists, so readers see every row exactly once at any stage of a compaction.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_extract

from skerry.operators.reshape import empty_table

COMPRESSION = "snappy"
# Records which load each row of a compacted segment came from.
LOAD_COLUMN = "_load"


class Segment(NamedTuple):
    """A directory holding the loads from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    path: str

    @classmethod
    def at(cls, path: str) -> "Segment":
        """Parse a segment from the path of its directory or of a file inside it."""
        segment_dir, first, last = re.match(
            r"(.*/load=(\d+)(?:-(\d+))?)", path
        ).groups()
        return cls(int(first), int(last or first), segment_dir)


def get_active_segments(segments: Iterable[Segment]) -> list[Segment]:
    """Return the segments that are not superseded by another, oldest first."""
    active: list[Segment] = []
    for segment in sorted(segments, key=lambda segment: (segment.first, -segment.last)):
        if not active or segment.last > active[-1].last:
            active.append(segment)
    return active


def scan_loads(
    spark: SparkSession, schema: str, segments: Sequence[Segment]
) -> DataFrame:
    """Read the given segments, tagging each row with its load number."""
    if not segments:
        return empty_table(spark, f"{schema}, {LOAD_COLUMN} INT")
    df = spark.read.schema(f"{schema}, {LOAD_COLUMN} INT").parquet(
        *(segment.path for segment in segments)
    )
    load_from_path = regexp_extract(
        "_metadata.file_path", r"/load=(\d+)/[^/]*\z", 1
    ).try_cast("int")
    return df.withColumn(LOAD_COLUMN, coalesce(LOAD_COLUMN, load_from_path))


def plan_compaction(
    sizes: Mapping[Segment, int], target_file_bytes: int
) -> Iterator[list[Segment]]:
    """Yield groups of adjacent segments to compact, given segment sizes in bytes ordered oldest first.

    A segment of at least ``target_file_bytes`` is never rewritten. A smaller one is deferred until its successors add
    up to its own size, so compaction at least doubles it and each row is rewritten only a logarithmic number of times.
    """
    for is_small, adjacent_segments in groupby(
        sizes, key=lambda segment: sizes[segment] < target_file_bytes
    ):
        candidates = list(adjacent_segments) if is_small else []
        while candidates and sizes[candidates[0]] > sum(
            sizes[segment] for segment in candidates[1:]
        ):
            candidates.pop(0)
        if len(candidates) > 1:
            yield candidates


def write_compacted(
    df: DataFrame, total_bytes: int, target_file_bytes: int, path: str
) -> None:
    """Rewrite ``total_bytes`` of data as files of up to roughly ``target_file_bytes``, sorted by the first column.

    Rebalancing keeps each value of that column in one task, unless it is skewed enough to be split.
    """
    sort_key = df.columns[0]
    num_files = max(ceil(total_bytes / target_file_bytes), 1)
    writer = (
        df.hint("rebalance", num_files, sort_key).sortWithinPartitions(sort_key).write
    )
    writer.option(
        "maxRecordsPerFile", ceil(df.count() * target_file_bytes / total_bytes)
    ).parquet(path, compression=COMPRESSION)
