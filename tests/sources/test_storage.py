"""Sinks and incremental tables."""

import logging
import os
from dataclasses import replace
from unittest.mock import DEFAULT, patch

import pytest
from pyspark.sql.functions import col, raise_error

from skerry.sources import incremental
from skerry.sources.incremental import AppendTables, PartitionedTable
from skerry.sources.sinks import publish_table, report, row_counts, save_csv, save_table
from tests.support import (
    at,
    make_bytes_read_counter,
    read_csv_rows,
    rows,
    stopped_at_commit,
    table,
)

KEY_VALUE_SCHEMA = "key INT, value STRING"


def test_csv_round_trip_preserves_values(spark, out):
    texts = [None, "", " a ", 'q"x', "[5.6,7.6)", "l\nb", "c\r\nd", "back\\", "#", "Å"]
    records = [
        (text, at("2023-10-29T00:30:00.000001"), 0.1 + 0.2, True) for text in texts
    ] + [(None,) * 4]
    original_df = table(
        spark, "text STRING, time TIMESTAMP, number DOUBLE, flag BOOLEAN", records
    )
    assert rows(save_csv(original_df, out, "table")) == rows(original_df)


def test_publish_overwrites_only_target_table_and_its_export(spark, out):
    publish_table(table(spark, KEY_VALUE_SCHEMA, [(1, "a")]), out, "other")
    publish_table(table(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]), out, "table")
    assert rows(
        publish_table(table(spark, KEY_VALUE_SCHEMA, [(3, "c")]), out, "table")
    ) == [(3, "c")]
    assert read_csv_rows(f"{out}/table.csv") == [{"key": "3", "value": "c"}]
    assert os.path.exists(f"{out}/other.parquet")


def test_report_logs_row_count(spark, out, caplog):
    with caplog.at_level(logging.INFO, "skerry"):
        report(spark.range(3), out, "some")
        report(spark.range(0), out, "none")
    assert caplog.messages == [
        f"3 rows in {out}/reports/some.csv",
        f"0 rows in {out}/reports/none.csv",
    ]


def test_rows_are_counted_without_rereading_output(spark, out):
    get_bytes_read = make_bytes_read_counter(spark)
    with row_counts() as counts:
        save_table(spark.range(1000), out, "table")
        report(spark.range(7).groupBy(col("id") % 2).count(), out, "findings")
    assert counts == {"table": 1000, "reports/findings": 2} and get_bytes_read() == 0


class TestAppendTables:
    @pytest.fixture
    def store(self, spark, out):
        return AppendTables(
            spark,
            out,
            "ledger",
            {"ledger": "key INT", "left": KEY_VALUE_SCHEMA, "right": KEY_VALUE_SCHEMA},
        )

    @staticmethod
    def load(store, records):
        pending_df = store.pending(
            table(store.spark, KEY_VALUE_SCHEMA, records), ["key"]
        )
        store.append(dict.fromkeys(store.schemas, pending_df))

    def test_appends_only_new_keys(self, store, out):
        assert rows(store.read("left")) == []
        self.load(store, [(1, "a")])
        self.load(store, [(1, "again"), (2, "b")])
        self.load(store, [(2, "again")])
        assert (
            rows(store.read("left"))
            == rows(store.read("right"))
            == [(1, "a"), (2, "b")]
        )
        assert sorted(os.listdir(f"{out}/left")) == ["load=1", "load=2"]

    def test_writer_skips_listing_after_first_load_and_new_writer_resumes(
        self, store, monkeypatch
    ):
        monkeypatch.setattr(incremental, "LOADS_PER_COMPACTION", 2)
        self.load(store, [(0, "new")])
        with patch.object(incremental, "glob", side_effect=AssertionError("listed")):
            for key in (1, 2, 3):
                self.load(store, [(0, "again"), (key - 1, "again"), (key, "new")])
        self.load(replace(store), [(1, "again"), (3, "again"), (4, "new")])
        assert rows(store.read("left")) == [(key, "new") for key in range(5)]

    def test_stale_writer_fails_once_and_retry_adds_no_duplicates(self, store):
        self.load(store, [(1, "a")])
        self.load(replace(store), [(2, "b")])
        with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
            self.load(store, [(2, "again"), (3, "c")])
        self.load(store, [(2, "again"), (3, "c")])
        assert rows(store.read("left")) == [(1, "a"), (2, "b"), (3, "c")]

    def test_failure_between_table_writes_causes_no_data_loss_or_duplicates(
        self, spark, store, out
    ):
        batch_df = table(spark, KEY_VALUE_SCHEMA, [(1, "a")])
        with pytest.raises(Exception, match="lost"):
            store.append(
                {
                    "ledger": batch_df,
                    "left": batch_df,
                    "right": batch_df.filter(raise_error("lost").isNull()),
                }
            )
        assert os.path.exists(f"{out}/left/load=1") and rows(store.read("left")) == []
        self.load(store, [(1, "a")])
        assert rows(store.read("left")) == rows(store.read("right")) == [(1, "a")]
        assert sorted(os.listdir(f"{out}/left")) == ["load=1", "load=2"]

    def test_ledger_is_compacted_into_few_segments(self, store, monkeypatch):
        monkeypatch.setattr(incremental, "LOADS_PER_COMPACTION", 2)
        for num_keys in range(1, 7):
            self.load(store, [(key, "a") for key in range(num_keys)])
            assert (
                len(
                    {
                        os.path.dirname(file)
                        for file in store.read("ledger").inputFiles()
                    }
                )
                <= 2
            )
        assert (
            rows(store.read("ledger"))
            == rows(store.read("left"), "key")
            == [(key,) for key in range(6)]
        )


class TestPartitionedTable:
    @pytest.fixture
    def stored(self, spark, out):
        stored = PartitionedTable(spark, out, KEY_VALUE_SCHEMA, col("key") % 10, "key")
        stored.replace(table(spark, KEY_VALUE_SCHEMA, [(1, "a"), (11, "b"), (2, "c")]))
        return stored

    def test_merge_rewrites_only_affected_partitions_and_is_readable_as_plain_parquet(
        self, spark, stored, out
    ):
        files_before = stored.read(["2"]).inputFiles()
        assert stored.merge(
            table(spark, KEY_VALUE_SCHEMA, [(21, "d")]), lambda old, new: old.union(new)
        ) == ["1"]
        expected = [(1, "a"), (2, "c"), (11, "b"), (21, "d")]
        assert (
            rows(stored.read())
            == rows(spark.read.parquet(out), "key", "value")
            == expected
        )
        assert stored.read(["2"]).inputFiles() == files_before

    def test_late_row_rewrites_one_bucket_and_bucket_count_cannot_change(
        self, spark, out
    ):
        bucketed = PartitionedTable(
            spark, out, KEY_VALUE_SCHEMA, col("value"), "key", buckets=10
        )
        bucketed.replace(
            table(
                spark,
                KEY_VALUE_SCHEMA,
                [(key, period) for key in range(500) for period in "ab"],
            )
        )
        affected_partitions = bucketed.merge(
            table(spark, KEY_VALUE_SCHEMA, [(7, "a")]), lambda old, new: old.union(new)
        )
        assert (
            bucketed.read(affected_partitions).count() < 75
            and bucketed.read().count() == 1001
        )
        with pytest.raises(ValueError, match="with 10 buckets, not 5"):
            PartitionedTable(
                spark, out, KEY_VALUE_SCHEMA, col("value"), "key", buckets=5
            ).read()

    def test_recovers_from_failure_between_partition_moves(self, spark, stored):
        move_patch = patch.object(
            incremental,
            "move",
            wraps=incremental.move,
            side_effect=[DEFAULT, OSError("stopped")],
        )
        with move_patch, pytest.raises(OSError, match="stopped"):
            stored.replace(table(spark, KEY_VALUE_SCHEMA, [(1, "new"), (2, "new")]))
        assert rows(stored.read()) == [(1, "new"), (2, "new")]

    def test_uncommitted_write_is_not_visible(self, spark, stored):
        with stopped_at_commit():
            stored.replace(table(spark, KEY_VALUE_SCHEMA, [(1, "half"), (3, "half")]))
        assert rows(stored.read()) == [(1, "a"), (2, "c"), (11, "b")]
        stored.replace(table(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
        assert rows(stored.read()) == [(1, "a"), (2, "new"), (11, "b")]
