"""Compaction of append-only tables."""

from contextlib import nullcontext
from math import log2

import pytest
from pyspark.sql.functions import col, md5

from skerry.sources.incremental import LOADS_PER_COMPACTION, AppendTables
from skerry.sources.segments import Segment, get_active_segments, plan_compaction
from tests.support import (
    read_csv_rows,
    read_data_files,
    rows,
    stopped_at_commit,
    stopped_at_move,
)

SCHEMAS = {"ledger": "id BIGINT", "values": "id BIGINT, value STRING"}


def load(store, first, count=1):
    batch_df = store.spark.range(first, first + count, numPartitions=1).withColumn(
        "value", md5(col("id").cast("string"))
    )
    store.append({"ledger": batch_df.limit(1), "values": batch_df})


def test_compacted_segment_supersedes_segments_in_its_range():
    names = ["1", "2", "1-2", "3", "1-4", "4", "5", "10"]
    active = get_active_segments(
        Segment.at(f"/out/load=9/table/load={name}/part-0") for name in names
    )
    assert [segment[:2] for segment in active] == [(1, 4), (5, 5), (10, 10)]


def test_compaction_bounds_segment_count_and_write_amplification():
    sizes = {}
    rewritten_bytes = 0
    file_bytes = 4096
    num_loads = 20_000
    for load_id in range(1, num_loads + 1):
        sizes[Segment(load_id, load_id, "")] = 1
        for group in (
            list(plan_compaction(sizes, file_bytes))
            if load_id % LOADS_PER_COMPACTION == 0
            else []
        ):
            size = sum(map(sizes.pop, group))
            sizes = dict(
                sorted(
                    {**sizes, Segment(group[0].first, group[-1].last, ""): size}.items()
                )
            )
            rewritten_bytes += size
        assert (
            len(sizes) <= load_id / file_bytes + log2(file_bytes) + LOADS_PER_COMPACTION
        )
    assert (
        sum(sizes.values()) == num_loads
        and rewritten_bytes < num_loads * log2(file_bytes) / 2
    )


def test_many_small_loads_are_compacted_into_few_files(spark, out):
    store = AppendTables(spark, out, "ledger", SCHEMAS)
    for i in range(100):
        load(store, i)
    for df in (
        store.read("values"),
        store.read("ledger"),
        spark.read.parquet(f"{out}/values"),
    ):
        assert (
            rows(df, "id") == [(i,) for i in range(100)] and len(df.inputFiles()) <= 6
        )


def test_compaction_respects_target_file_size_and_skips_full_segments(spark, out):
    store = AppendTables(spark, out, "ledger", SCHEMAS, file_bytes=50_000)
    load(store, 0, 3000)
    full_segment_files = read_data_files(f"{out}/values")
    for first_id in range(3000, 9000, 1000):
        load(store, first_id, 1000)
    store.compact()
    compacted_sizes = [
        len(content) for content in read_data_files(f"{out}/values/load=2-7").values()
    ]
    assert (
        full_segment_files.items() <= read_data_files(f"{out}/values").items()
        and max(compacted_sizes) < 55_000
    )
    assert rows(store.read("values"), "id") == [(i,) for i in range(9000)]


@pytest.mark.parametrize(
    ("stop", "number"),
    [
        (stopped_at_commit, 1),
        (stopped_at_commit, 2),
        (stopped_at_move, 3),
        (stopped_at_move, 7),
    ],
)
def test_interrupted_compaction_preserves_rows_and_excludes_uncommitted_loads(
    spark, out, stop, number
):
    store = AppendTables(spark, out, "ledger", SCHEMAS)
    for first_id in range(4):
        with stopped_at_commit() if first_id == 1 else nullcontext():
            load(store, first_id)
    with stop(number):
        store.compact()
    assert (
        rows(store.read("values"), "id")
        == rows(store.read("ledger"))
        == [(0,), (2,), (3,)]
    )
    load(store, 4)
    store.compact()
    dfs = (
        store.read("values"),
        store.read("ledger"),
        spark.read.parquet(f"{out}/values"),
    )
    assert [rows(df, "id") for df in dfs] == [[(0,), (2,), (3,), (4,)]] * 3


def test_incremental_export_takes_only_unexported_loads_from_compacted_segment(
    spark, out
):
    store = AppendTables(spark, f"{out}/store", "ledger", SCHEMAS)
    load(store, 0)
    store.export_csv("values", f"{out}/export")
    load(store, 1)
    with stopped_at_commit():
        store.export_csv("values", f"{out}/export")
    load(store, 2)
    store.compact()
    for _ in range(2):
        store.export_csv("values", f"{out}/export")
        assert [record["id"] for record in read_csv_rows(f"{out}/export")] == [
            "0",
            "1",
            "2",
        ]
