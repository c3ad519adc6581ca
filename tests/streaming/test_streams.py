"""Streaming jobs with out-of-order data, duplicates and crashes. The hand-written responses are synthetic."""

import os
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from skerry import streaming
from skerry.definitions import load_sql_definition
from skerry.sources.market import ACTUAL_LOAD, DAY_AHEAD_LOAD
from skerry.streaming import file_sink
from skerry.streaming.ingest import open_air_ingest_tables
from skerry.streaming.runner import TriggerConfig
from tests.builders import (
    air_body,
    air_payload,
    market_document_xml,
    period,
    power_payload,
    air_reading,
    series,
)
from tests.support import (
    assert_same_table,
    at,
    rows,
    run_sql,
    sample_dir,
    stopped_at_commit,
)

# Each stream's source table and number of commits per batch (None if Spark's file sink handles the commits).
STREAMS = {
    "stream_air_episodes": ("air_hours", 2),
    "stream_air_ingest": ("air_payloads", None),
    "stream_generation_upsert": ("power_payloads", 1),
    "stream_load_alignment": ("power_payloads", 1),
    "stream_request_ledger": ("traffic_payloads", 2),
    "stream_traffic_daily": ("traffic_hours", 2),
    "stream_traffic_fan_out": ("traffic_payloads", 1),
}
SINK_LOG = "sink/_spark_metadata"
COMMIT_LOG = "checkpoint/commits"


@contextmanager
def last_batch_uncommitted(out, *logs):
    """Simulate an air stream crash after its last batch wrote data and state but before it updated ``logs``."""
    yield
    for log in logs:
        latest_entry = max(
            Path(out, "stream_air_ingest", log).glob("[0-9]*"),
            key=lambda path: int(path.stem),
        )
        latest_entry.unlink()
        latest_entry.with_name(f".{latest_entry.name}.crc").unlink(missing_ok=True)


def numbered_air_payload(payload_id):
    return air_payload(
        payload_id,
        (
            air_body(air_reading("2024-01-01T00:00Z", payload_id))
            if payload_id % 10
            else "[{"
        ),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_ordering_duplicates_batching_and_restarts(
    spark, landing, out, name
):
    job, (source, num_commits) = getattr(streaming, name), STREAMS[name]
    sample = pq.read_table(f"{sample_dir('sf0.01')}/{source}.parquet")
    first_idx, second_idx, third_idx = np.array_split(
        np.random.default_rng(0).permutation(sample.num_rows), 3
    )

    landing.add(source, sample.take(first_idx))
    job(spark, landing.dir, out)
    landing.add(source, sample.take(second_idx))
    landing.add(source, sample.take(np.concatenate([third_idx, first_idx])))
    with (
        stopped_at_commit(num_commits)
        if num_commits
        else last_batch_uncommitted(out, SINK_LOG, COMMIT_LOG)
    ):
        job(spark, landing.dir, out, pace=TriggerConfig(max_files=1))
    result_df = job(spark, landing.dir, out, pace=TriggerConfig(max_files=1))
    assert_same_table(
        result_df, run_sql(load_sql_definition(name), sample_dir("sf0.01"))
    )

    files_before = set(Path(out).glob("**/*.parquet"))
    job(spark, landing.dir, out)
    assert set(Path(out).glob("**/*.parquet")) == files_before


def test_late_reading_merges_two_episodes_across_month_boundary(spark, landing, out):
    def ingest_readings(*readings):
        landing.add(
            "air_hours",
            [
                (1, 2024, "PM10", at("2024-02-01", hour), value, True)
                for hour, value in readings
            ],
        )
        return rows(
            streaming.stream_air_episodes(spark, landing.dir, out),
            "first_hour",
            "high_hours",
            "peak",
        )

    episodes = ingest_readings(
        (-9, 51.0), (-6, 51.0), (-3, 60.0), (0, 50.0), (3, 70.0), (6, 51.0), (10, 55.0)
    )
    assert episodes == [
        (at("2024-02-01", -9), 3, 60),
        (at("2024-02-01", 3), 2, 70),
        (at("2024-02-01", 10), 1, 55),
    ]
    assert ingest_readings((0, 52.0)) == [(at("2024-02-01", -9), 6, 70), episodes[2]]
    assert ingest_readings((8, 1.0)) == [(at("2024-02-01", -9), 6, 70), episodes[2]]


def test_load_alignment_stores_unmatched_rows_and_ignores_stale_responses(
    spark, landing, out
):
    def ingest_payload(payload_id, product, quantity):
        body = market_document_xml(
            series(None, period("2024-01-01T00:00Z", "PT60M", quantity))
        )
        landing.add("power_payloads", [power_payload(payload_id, product, body)])
        return rows(
            streaming.stream_load_alignment(spark, landing.dir, out),
            "day_ahead",
            "actual",
        )

    assert ingest_payload(5, ACTUAL_LOAD, 98) == [(None, 98)]
    assert ingest_payload(2, DAY_AHEAD_LOAD, 100) == [(100, 98)]
    assert ingest_payload(4, ACTUAL_LOAD, 500) == [(100, 98)]


def test_file_with_old_mtime_is_ingested_and_failures_are_quarantined_once(
    spark, landing, out
):
    bad_payloads = [air_payload(1, "[{"), air_payload(2, "Busy", 503)]
    landing.add("air_payloads", bad_payloads)
    assert rows(streaming.stream_air_ingest(spark, landing.dir, out)) == []

    landing.add(
        "air_payloads",
        [*bad_payloads, air_payload(3, air_body(air_reading("1978-01-01T00:00Z", 4)))],
    )
    os.utime(max(Path(landing.dir, "air_payloads.parquet").iterdir()), (1e9, 1e9))
    assert rows(
        streaming.stream_air_ingest(spark, landing.dir, out), "payload_id", "time"
    ) == [(3, at("1978-01-01"))]
    quarantined = rows(
        open_air_ingest_tables(spark, out).read("quarantine"),
        "payload_id",
        "body",
        "status",
    )
    assert quarantined == [(1, "[{", "malformed"), (2, "Busy", "http_error")]


def test_batch_committed_to_sink_but_not_checkpoint_is_ingested_exactly_once(
    spark, landing, out
):
    landing.add("air_payloads", [numbered_air_payload(1)] * 3)
    with last_batch_uncommitted(out, COMMIT_LOG):
        streaming.stream_air_ingest(spark, landing.dir, out)
    landing.add("air_payloads", [numbered_air_payload(1), numbered_air_payload(2)])
    assert rows(streaming.stream_air_ingest(spark, landing.dir, out), "value") == [
        (1,),
        (2,),
    ]


def test_batch_duration_stays_stable_and_output_is_compacted(
    spark, landing, out, monkeypatch
):
    monkeypatch.setattr(file_sink, "MAX_RECENT_FILES", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    for i in range(50):
        landing.add(
            "air_payloads", [numbered_air_payload(i), numbered_air_payload(i // 2)]
        )
    with stopped_at_commit():
        streaming.stream_air_ingest(
            session, landing.dir, out, pace=TriggerConfig(max_files=1)
        )
    commit_times = [
        Path(out, "stream_air_ingest", COMMIT_LOG, str(batch)).stat().st_mtime
        for batch in range(50)
    ]
    assert np.median(np.diff(commit_times[35:])) < 2 * np.median(
        np.diff(commit_times[:15])
    )

    tables = open_air_ingest_tables(session, out)
    expected = [(i,) for i in range(52) if i % 10]
    assert rows(tables.read("readings"), "value") == expected[:-1]
    tables.consolidate()
    landing.add("air_payloads", [numbered_air_payload(51), numbered_air_payload(7)])
    readings_df = streaming.stream_air_ingest(session, landing.dir, out)
    assert (
        rows(readings_df, "value") == expected
        and len(set(rows(readings_df.select(input_file_name())))) == 2
    )
    assert (
        rows(
            session.read.parquet(f"{out}/stream_air_ingest/sink").filter(
                "target = 'readings'"
            ),
            "value",
        )
        == expected
    )
    assert rows(tables.read("quarantine"), "payload_id") == [
        (i,) for i in range(0, 50, 10)
    ]
