"""Merge-on-read tables for streaming aggregations: write cost per batch and read consistency after a crash."""

import pytest
from pyspark.sql.functions import col

from skerry import streaming
from skerry.definitions import load_sql_definition
from skerry.sources.incremental import PartitionedTable
from skerry.streaming.updates import MergeOnReadTable
from tests.support import (
    assert_same_table,
    at,
    read_data_files,
    rows,
    run_sql,
    stopped_at_commit,
    table,
)

SCHEMA = "id BIGINT, value BIGINT"


def open_table(spark, out, fold_percent=25):
    return MergeOnReadTable(
        PartitionedTable(spark, f"{out}/values", SCHEMA, col("id") % 2, "id"),
        ["id"],
        fold_percent,
    )


def update(spark, out, values_by_id, **options):
    open_table(spark, out, **options).update(table(spark, SCHEMA, values_by_id.items()))


def test_changes_stay_in_log_until_compaction_threshold_is_exceeded(spark, out):
    expected = dict.fromkeys(range(12), 0)
    update(spark, out, expected)
    base_files = read_data_files(f"{out}/values")
    for changes in ({1: 5, 20: 6}, {}, {1: None}):
        update(spark, out, changes)
        expected |= changes
        assert (
            dict(rows(open_table(spark, out).read())) == expected
            and read_data_files(f"{out}/values") == base_files
        )

    update(spark, out, {2: 7})
    assert dict(
        rows(spark.read.parquet(f"{out}/values"), "id", "value")
    ) == expected | {2: 7}
    update(spark, out, {1: 8}, fold_percent=0)
    assert dict(
        rows(spark.read.parquet(f"{out}/values"), "id", "value")
    ) == expected | {2: 7, 1: 8}


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_batch_is_atomic_on_crash_before_or_during_compaction(spark, out, commit):
    update(spark, out, dict.fromkeys(range(8), 0))
    update(spark, out, {1: 1})
    before = dict.fromkeys(range(8), 0) | {1: 1}
    changes = {1: 2, 2: 2, 9: 2}
    with stopped_at_commit(commit):
        update(spark, out, changes)
    assert rows(open_table(spark, out).read()) == sorted(
        (before if commit == 1 else before | changes).items()
    )
    update(spark, out, changes)
    assert (
        rows(open_table(spark, out).base.read())
        == rows(open_table(spark, out).read())
        == sorted((before | changes).items())
    )


def test_small_batch_writes_only_affected_days(spark, landing, out):
    records = [
        (station, at("2024-01-01", hour), hour % 50, 1.0)
        for station in range(5)
        for hour in range(24 * 60)
    ]
    landing.add(
        "traffic_hours",
        [(line_no, *record) for line_no, record in enumerate(records, start=1)],
    )
    streaming.stream_traffic_daily(spark, landing.dir, out)
    job_dir = f"{out}/stream_traffic_daily"
    base_files = read_data_files(f"{job_dir}/days")

    stale_update = (0, 2, at("2024-01-05"), 999, 1.0)
    null_update = (10**6, 1, at("2024-02-01", 23), None, None)
    landing.add(
        "traffic_hours",
        [stale_update, null_update, (10**6 + 1, 7, at("1969-12-31", 23), None, None)],
    )
    daily_df = streaming.stream_traffic_daily(spark, landing.dir, out)
    assert_same_table(
        daily_df, run_sql(load_sql_definition("stream_traffic_daily"), landing.dir)
    )
    assert (
        read_data_files(f"{job_dir}/days") == base_files
        and spark.read.parquet(f"{job_dir}/days_changes/rows").count() == 3
    )
