"""Tests for row numbering, versioning, reshaping, manifest and execution hint operators."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from skerry.operators.execution import broadcast_if_small
from skerry.operators.manifest import explode_windows, pending
from skerry.operators.numbering import add_row_numbers
from skerry.operators.reshape import conform_to_schema, pivot_strict, union_by_name
from skerry.operators.versions import (
    get_latest_rows,
    get_latest_values,
    aggregate_per_timestamp,
)
from tests.support import at, rows, table


def test_row_numbers_are_contiguous_across_partitions(spark):
    keys_df = spark.range(400_000, numPartitions=5).select(xxhash64("id").alias("key"))
    numbered_df = add_row_numbers(keys_df, ["key"], "number", start=5_000_000_000)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.toArrow().sort_by("key")["number"].to_pylist() == list(
        range(5_000_000_000, 5_000_400_000)
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert rows(add_row_numbers(table(spark, "key INT", []), ["key"], "number")) == []


def test_latest_version_is_selected_even_if_value_is_null(spark):
    versions_df = table(
        spark,
        "key INT, version INT, value INT",
        [(1, 1, 10), (1, 2, None), (2, 5, 7), (2, 5, 7), (2, 4, 9)],
    )
    expected = [(1, 2, None), (2, 5, 7)]
    assert (
        rows(get_latest_values(versions_df, ["key"], "version", ["value"])) == expected
    )
    assert rows(get_latest_rows(versions_df, ["key"], "version")) == expected


@pytest.mark.parametrize(("pack", "minutes"), [(1, 60), (6, 60), (32, 15)])
def test_packed_aggregation_matches_group_by_with_unaligned_timestamps(
    spark, pack, minutes
):
    rng = random.Random(5)
    times = [
        at("1970-01-01", rng.randrange(-30, 30) + rng.choice([0, 0, 0.25, 0.01]))
        for _ in range(400)
    ]
    records = [
        (rng.randrange(3), time, rng.choice([None, 1, 5])) for time in [*times, None]
    ]
    readings_df = table(spark, "key INT, time TIMESTAMP, value INT", records)
    aggregations = {"sum": lambda condition: F.sum(when(condition, col("value")))}
    result_df = aggregate_per_timestamp(
        readings_df, ["key"], "time", aggregations, pack, minutes
    )
    assert rows(result_df) == rows(
        readings_df.dropna(subset="time").groupBy("key", "time").sum("value")
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    lengths=st.sets(st.integers(-500, 30_000), min_size=1, max_size=30),
    hours=st.integers(1, 120),
)
def test_windows_cover_range_without_gaps_or_overlaps(spark, lengths, hours):
    intervals = [
        (minutes, at("2023-10-20"), at("2023-10-20", minutes / 60))
        for minutes in lengths | {0, 120 * hours}
    ]
    windows_df = explode_windows(
        table(spark, "key INT, start TIMESTAMP, end TIMESTAMP", intervals),
        col("start"),
        col("end"),
        hours,
    )
    expected = [
        (
            minutes,
            at("2023-10-20", offset // 60),
            at("2023-10-20", offset // 60 + hours),
        )
        for minutes, *_ in intervals
        for offset in range(0, minutes, hours * 60)
    ]
    assert rows(windows_df, "key", "window_start", "window_end") == sorted(expected)


def test_pending_preserves_duplicates_of_unfinished_work(spark):
    work_df = table(spark, "key INT", [(1,), (2,), (2,)])
    completed_df = table(spark, "key INT", [(1,), (1,), (None,)])
    assert rows(pending(work_df, completed_df, ["key"])) == [(2,), (2,)]


@pytest.mark.parametrize(
    ("max_rows", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, capsys, max_rows, join):
    spark.range(1000).join(
        broadcast_if_small(spark.range(100), max_rows), "id"
    ).explain()
    assert join in capsys.readouterr().out


def test_union_and_conform_to_schema_match_columns_by_name(spark):
    union_df = union_by_name(
        [
            table(spark, "a STRING, b INT", [("1", 2)]),
            table(spark, "c INT, a STRING", [(3, "x")]),
        ]
    )
    assert rows(conform_to_schema(union_df, "b BIGINT, a INT, d DATE")) == [
        (None, None, None),
        (2, 1, None),
    ]


def test_pivot_strict_rejects_duplicate_cells_even_if_null(spark):
    cells = [
        ("q1", "a", 1),
        ("q1", "b", 2),
        ("q2", "a", None),
        ("q3", "other", 4),
        ("q3", "other", 4),
    ]

    def pivot(records):
        long_df = table(spark, "tid STRING, series STRING, value INT", records)
        return pivot_strict(
            long_df, ["tid"], "series", col("value"), {"a": "first", "b": "second"}
        )

    assert rows(pivot(cells)) == [("q1", 1, 2), ("q2", None, None)]
    with pytest.raises(Exception, match="Repeated series cell at .*q2"):
        pivot([*cells, ("q2", "a", None)]).count()
