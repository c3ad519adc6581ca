"""Partitioning and task sizing as the input grows. All files and response bodies are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from skerry.operators import execution
from skerry.plans import air, imports, traffic
from skerry.plans.imports import power_history
from skerry.plans.traffic.hours import MeasureUpsertTable
from skerry.session import cached
from skerry.sources import growing, responses, sinks
from skerry.sources.inventory import Folder
from skerry.sources.market import ACTUAL_LOAD
from skerry.sources.tables import read_payloads, read_table
from skerry.sources.traffic import TOTALS_SCHEMA, parse_traffic
from tests.builders import (
    market_document_xml,
    node,
    period,
    power_payload,
    series,
    traffic_body,
    traffic_payload,
)
from tests.support import at, read_data_files, read_report, rows, stage_tasks


def test_small_files_are_listed_and_read_by_few_tasks_in_callers_session(
    spark, download
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.unset("spark.sql.files.openCostInBytes")
    for n in range(100 * cores):
        folder = Folder(session, download(f"id={n}/2024.csv", str(n)))
    conf_before = session.conf.getAll
    with stage_tasks(session) as task_counts:
        texts_df = folder.texts(folder.files())
        assert rows(texts_df.selectExpr("int(text)")) == [
            (n,) for n in range(100 * cores)
        ]
    assert max(task_counts) <= max(2 * cores, 8)
    texts_df.createTempView("texts")
    assert session.catalog.tableExists("texts") and session.conf.getAll == conf_before


def test_frame_import_lists_files_once_and_skips_already_imported_files(
    spark, download, out
):
    session = spark.newSession()
    listing_tasks = 23
    num_frames = 101
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    session.conf.set("spark.sql.files.openCostInBytes", "32MB")

    def write_frame(frame_id, text=",G1\n2024-01-01T00:00Z,5\n"):
        return download(
            f"frame_id={frame_id}/country=Å b+%2541/day=2024-01-01/50%.csv", text
        )

    for frame_id in range(num_frames):
        source = write_frame(frame_id)
    with stage_tasks(session) as first_task_counts:
        imports.import_unit_frames(session, source, out)
    write_frame(num_frames)
    write_frame(num_frames + 1, "")
    write_frame("none", "")
    with stage_tasks(session) as second_task_counts:
        frames_df = imports.import_unit_frames(session, source, out)
    assert rows(frames_df, "frame_id", "country", "hours.cells") == [
        (n, "Å b+%41", [["5"]]) for n in range(num_frames + 1)
    ]
    assert read_report(out, "unreadable_frames", "fault") == [("empty",), ("path",)]
    assert max(second_task_counts) < num_frames == max(first_task_counts)
    assert (
        first_task_counts.count(listing_tasks)
        == second_task_counts.count(listing_tasks)
        == 1
    )


def test_csv_export_is_split_into_files_with_headers(spark, landing, out, monkeypatch):
    monkeypatch.setattr(sinks, "RECORDS_PER_FILE", 10)
    landing.add(
        "traffic_hours", [(n, 1, at("2024-01-01", n), n, 1.0) for n in range(25)]
    )
    assert rows(traffic.traffic_csv_export(spark, landing.dir, out), "volume") == [
        (n,) for n in range(25)
    ]
    lines_per_file = [
        content.splitlines()
        for content in read_data_files(f"{out}/aggvol.csv").values()
    ]
    assert {lines[0] for lines in lines_per_file} == {b"id,time,volume,coverage"}
    assert sorted(len(lines) - 1 for lines in lines_per_file) == [5, 10, 10]


def test_stuck_run_detection_parallelism_scales_with_row_count(
    spark, landing, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 10)
    landing.add(
        "air_hours",
        [
            (n // 10, 2024, "NO2", at("2024-01-01", n % 10), n % 10 // 7, True)
            for n in range(230)
        ],
    )
    with stage_tasks(spark) as task_counts:
        assert rows(air.air_stuck_runs(spark, landing.dir), "id", "hours") == [
            (n, 7) for n in range(23)
        ]
    assert 23 in task_counts


def test_text_file_split_size_is_bounded_at_low_parallelism(spark, download):
    session = spark.newSession()
    source = download("cube.csv", ("x" * 1023 + "\n") * 80 * 1024)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    assert Folder(session, source).lines().select("split").distinct().count() == 3
    session.conf.set("spark.sql.files.maxPartitionBytes", "16MB")
    assert Folder(session, source).lines().select("split").distinct().count() == 5


@pytest.fixture
def parsed_shares(landing, monkeypatch):
    """Write 40 responses to one file, target 4 per task, and return a list recording how many each task parses."""
    partition_sizes = []
    nodes = (
        node(at("2024-01-01", 100 * n).isoformat(), 5, bins={"[...,5.6)": 3})
        for n in range(40)
    )
    bodies = list(map(traffic_body, nodes))

    def record_and_parse(payloads, *parts):
        partition_sizes.extend(
            count for _, count in rows(payloads.groupBy(spark_partition_id()).count())
        )
        return parse_traffic(payloads, *parts)

    landing.add(
        "traffic_payloads",
        [traffic_payload(n, body, window=n) for n, body in enumerate(bodies)],
    )
    monkeypatch.setattr(responses, "BODY_BYTES_PER_TASK", 4 * len(bodies[0]))
    monkeypatch.setattr("skerry.sources.traffic.parse_traffic", record_and_parse)
    return partition_sizes


def test_full_load_repartitions_payloads_from_large_file(
    spark, landing, out, parsed_shares
):
    active_period = at("2024-01-01").isoformat(), at("2024-01-01", 4000).isoformat()
    landing.add(
        "stations",
        [(1, "traffic", "P1", "Bridge", "VEHICLE", "0301", 60.0, 10.0, *active_period)],
    )
    summary_df = traffic.traffic_full_load(
        spark, landing.dir, out, as_of=at("2025-01-01")
    )
    assert rows(summary_df, "answered", "total_rows", "length_rows", "volume") == [
        (40, 40, 40, 200)
    ]
    assert sum(parsed_shares) == 40 and max(parsed_shares) <= 10


def test_hourly_by_length_repartitions_payloads_and_avoids_one_file_per_retry(
    spark, landing, out, parsed_shares
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    session.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", False)
    landing.add("traffic_payloads", rows(read_payloads(spark, landing.dir, "traffic")))
    loaded_df = traffic.traffic_hourly_by_length(session, landing.dir, out)
    assert rows(loaded_df, "time", "volume") == [
        (at("2024-01-01", 100 * n), 3) for n in range(40)
    ]
    assert sum(parsed_shares) == 80 and max(parsed_shares) <= 12
    assert len(loaded_df.inputFiles()) <= 21


def test_length_upsert_repartitions_payloads_from_large_file(
    spark, landing, out, parsed_shares
):
    merged_df = traffic.traffic_length_upsert(spark, landing.dir, out)
    assert rows(merged_df, "time", "volume", "origin") == [
        (at("2024-01-01", 100 * n), 3, "inserted") for n in range(40)
    ]
    assert sum(parsed_shares) == 40 and max(parsed_shares) <= 10


def spy_on_cache(monkeypatch, module):
    """Return a list that records the rows of each DataFrame the module caches."""
    cached_rows = []

    def record_and_cache(df):
        cached_rows.append(df.collect())
        return cached(df)

    monkeypatch.setattr(module, "cached", record_and_cache)
    return cached_rows


def test_traffic_sync_caches_raw_line_and_file_name_only_for_quarantined_totals(
    spark, download, out, monkeypatch
):
    cached_rows = spy_on_cache(monkeypatch, growing)
    source = download("aggvol.csv", "1,2024-01-01T01:00:00+01:00,5,1.0\ntorn\n")
    synced_df = imports.sync_traffic_files(
        spark, f"{source}/aggvol.csv", f"{source}/lengthvol.csv", out
    )
    assert rows(synced_df, "position", "time", "volume") == [(1, at("2024-01-01"), 5)]
    quarantined_df = spark.read.parquet(f"{out}/quarantine/traffic_file_lines.parquet")
    assert rows(quarantined_df, "file", "position", "line") == [
        ("aggvol.csv", 2, "torn")
    ]
    assert str(cached_rows).count("aggvol.csv") == 1 and ",5,1.0" not in str(
        cached_rows
    )


def test_deduplication_parallelism_scales_with_row_count(
    spark, landing, out, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 10)
    landing.add(
        "traffic_hours", [(n, 1, at("2024-01-01", n // 2), n, 1.0) for n in range(230)]
    )
    with stage_tasks(spark) as task_counts:
        deduplicated_df = traffic.traffic_hours_dedup(spark, landing.dir, out)
    assert rows(deduplicated_df, "volume", "copies", "conflicting") == [
        (n, 2, True) for n in range(1, 230, 2)
    ]
    assert 23 in task_counts


def test_upsert_writes_one_file_per_aggregation_task(spark, landing, out, monkeypatch):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 40)
    landing.add(
        "traffic_hours", [(n, 1, at("2024-01-01", n % 100), n, 1.0) for n in range(200)]
    )
    upsert_table = MeasureUpsertTable(spark, out, TOTALS_SCHEMA, buckets=4)
    upsert_table.add_lines(read_table(spark, landing.dir, "traffic_hours"))
    assert rows(upsert_table.read(), "time", "volume") == [
        (at("2024-01-01", n), 100 + n) for n in range(100)
    ]
    assert len(upsert_table.read().inputFiles()) == 5


def test_power_merge_caches_points_only_once(
    spark, landing, download, out, monkeypatch
):
    cached_rows = spy_on_cache(monkeypatch, power_history)
    body = market_document_xml(series(None, period("2024-01-01T00:00Z", "PT1H", 7)))
    landing.add("power_payloads", [power_payload(1, ACTUAL_LOAD, body)])
    download(
        "generation.csv",
        "bzn,prodtype,timestamp,quantity\nZ1,Hydro,2023-12-31 23:00:00+00:00,1.0\n",
    )
    source = download(
        "load.csv", "bzn,datetime,DayAhead,Actual\nZ1,2024-01-01 00:00:00+00:00,,2.0\n"
    )
    merged_df = imports.merge_power_history(
        spark, f"{source}/generation.csv", f"{source}/load.csv", landing.dir, out
    )
    assert rows(merged_df, "product", "quantity", "origin") == [
        ("actual", 7.0, "new"),
        ("generation", 1.0, "saved"),
    ]
    assert read_report(out, "power_history_rows", "kept", "displaced", "new") == [
        ("0", "1", "1"),
        ("1", "0", "0"),
    ]
    assert [len(points) for points in cached_rows] == [1]
