"""Tests for incrementally syncing landing tables from growing files. All files, valid or corrupt, are synthetic."""

import gzip
import json

import pytest

from skerry.plans import imports
from skerry.plans.air import air_daily_means
from skerry.plans.imports.station_ids import AIR_ID_ORIGIN
from skerry.plans.linked import municipal_environment_panel
from skerry.plans.traffic import length_lines_repair, traffic_hours_dedup
from skerry.sources.tables import read_table
from tests.builders import air_body, air_payload, population_cell, air_reading
from tests.support import (
    LandingZone,
    at,
    read_data_files,
    read_report,
    rows,
    stopped_at_commit,
    stopped_at_move,
)

HOUR = "2024-01-01T01:00:00+01:00"
HEADER = "value,qualitycontrolled,component,id,time"


def test_traffic_sync_ingests_lines_exactly_once_across_interruptions(
    spark, download, landing
):
    landing.add("traffic_hours", [(50, 7, at("2024-01-01"), 0, 0.0)])
    totals = f"﻿id,time,volume,coverage\r\n7,{HOUR},1,1.0\r\n7,{HOUR},2,0.25\r\n7,junk,3,\r\n8,,,\r\n"
    lengths = f"7,{HOUR},[5.6,7.6),4,1.0\n" * 2 + "torn\n"

    def sync(max_chars=None):
        download("totals.csv", totals[:max_chars])
        source = download("lengths.csv", lengths[:max_chars])
        synced_df = imports.sync_traffic_files(
            spark, f"{source}/totals.csv", f"{source}/lengths.csv", landing.dir
        )
        return rows(
            synced_df,
            "target",
            "position",
            "import_no",
            "id",
            "length",
            "volume",
            "coverage",
        )

    first_batch = [
        ("aggvol", 2, 1, 7, None, 1, 1.0),
        ("lengthvol", 1, 1, 7, "[5.6,7.6)", 4, 1.0),
    ]
    assert sync(86) == first_batch
    snapshot = read_data_files(landing.dir)
    assert sync(86) == first_batch and read_data_files(landing.dir) == snapshot
    with stopped_at_commit():
        sync()
    assert read_data_files(landing.dir) == snapshot
    with stopped_at_move(3):
        sync()
    second_batch = [
        ("aggvol", 3, 2, 7, None, 2, 0.25),
        ("aggvol", 5, 2, 8, None, None, None),
        ("lengthvol", 2, 2, *first_batch[1][3:]),
    ]
    assert (
        sync() == sorted(first_batch + second_batch)
        and snapshot.items() <= read_data_files(landing.dir).items()
    )
    quarantined_df = spark.read.parquet(
        f"{landing.dir}/quarantine/traffic_file_lines.parquet"
    )
    assert rows(quarantined_df, "file", "position", "line") == [
        ("lengths.csv", 3, "torn"),
        ("totals.csv", 1, "id,time,volume,coverage"),
        ("totals.csv", 4, "7,junk,3,"),
    ]
    assert rows(traffic_hours_dedup(spark, landing.dir), "volume", "copies") == [(2, 3)]
    assert rows(length_lines_repair(spark, landing.dir), "line_no") == [(1,), (2,)]
    with pytest.raises(
        ValueError, match="totals.csv .* is shorter than what was imported"
    ):
        sync(86)


def test_part_files_are_ingested_in_numeric_order_across_splits(spark, download, out):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)

    def sync(**part_files):
        for name, volumes in part_files.items():
            source = download(
                f"totals/{name}.csv", "\n".join(f"7,,{volume}," for volume in volumes)
            )
        return rows(
            imports.sync_traffic_files(
                session, f"{source}/totals", f"{source}/none", out
            ),
            "position",
            "volume",
        )

    assert sync(part9=range(1, 100), part10=range(100, 200)) == [
        (n, n) for n in range(1, 199)
    ]
    assert sync(part11=range(200, 251)) == [(n, n) for n in range(1, 250)]
    with pytest.raises(ValueError, match="before the pieces ahead of it were complete"):
        sync(part9=range(1, 101))


def test_rewritten_file_is_rejected_unless_imported_prefix_is_unchanged(
    spark, download, out
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)

    def sync(volumes, partial_line=""):
        source = download(
            "totals.csv",
            "".join(f"7,,{volume},\n" for volume in volumes) + partial_line,
        )
        return rows(
            imports.sync_traffic_files(
                session, f"{source}/totals.csv", f"{source}/none", out
            ),
            "volume",
        )

    sync(range(60), partial_line="7,,6")
    snapshot = read_data_files(out)
    for revised_volumes in ([*range(30), 99, *range(31, 90)], [*range(59), 1000]):
        with pytest.raises(
            ValueError,
            match="totals.csv .* no longer begins with the lines that were imported",
        ):
            sync(revised_volumes)
    assert read_data_files(out) == snapshot and sync(range(90)) == [
        (n,) for n in range(90)
    ]


def test_checkpoint_sync_waits_for_complete_files_and_preserves_extra_columns(
    spark, download, out
):
    compressed = gzip.compress(
        f"flag,Value,{HEADER}\nTrue,1e3,2.5,,O3,8,{HOUR}\n,,-1,False,,8,\ntorn\n".encode()
    )
    download("station_7_2023.csv.gz", f"{HEADER}\n1.5,True,NO2,7,{HOUR}\n")
    download("id=8/year=2024/part.csv.gz", compressed[:-9])
    download("9_2024.csv", "value\n3")
    source = download("undated.csv", f"{HEADER}\n")

    def sync():
        synced_df = imports.sync_air_checkpoints(spark, source, out)
        return rows(
            synced_df, "id", "year", "value", "field", "number_value", "text_value"
        )

    first_batch = [(7, 2023, 1.5, None, None, None)]
    assert sync() == first_batch
    assert read_report(out, "unreadable_air_checkpoints", "file", "fault") == [
        ("9_2024.csv", "unfinished"),
        ("id=8/year=2024/part.csv.gz", "unreadable"),
        ("undated.csv", "path"),
    ]
    download("id=8/year=2024/part.csv.gz", compressed)
    download("9_2024.csv", "value\n35\n")
    download("station_7_2023.csv.gz", b"not opened again")
    with stopped_at_move(2):
        sync()
    extra_column_rows = [
        (8, 2024, 2.5, "Value", 1000, None),
        (8, 2024, 2.5, "flag", None, "True"),
    ]
    expected = [
        *first_batch,
        (8, 2024, -1, None, None, None),
        *extra_column_rows,
        (9, 2024, 35, None, None, None),
    ]
    assert sync() == expected
    snapshot = read_data_files(f"{out}/air_hours.parquet")
    assert (
        sync() == expected and read_data_files(f"{out}/air_hours.parquet") == snapshot
    )
    assert read_report(out, "unreadable_air_checkpoints", "fault") == [
        ("changed_since_import",),
        ("path",),
    ]
    assert read_report(out, "further_air_columns", "field", "files") == [
        ("Value", "1"),
        ("flag", "1"),
    ]
    assert rows(
        spark.read.parquet(f"{out}/quarantine/air_checkpoint_lines.parquet"), "line"
    ) == [("torn",)]
    assert rows(air_daily_means(spark, out), "id", "component") == [
        (7, "NO2"),
        (8, "O3"),
    ]


def test_air_readings_keep_their_station_on_traffic_station_id_collision(
    spark, download, landing, tmp_path
):
    landing.add(
        "lookup_docs", [("codes_at_2020-01-01", "code,name\n0301,Oslo\n4601,Bergen")]
    )
    landing.add(
        "cube_cells",
        [population_cell(code, "000", 2024, "1") for code in ("0301", "4601")],
    )
    archive = LandingZone(tmp_path / "saved")
    archive.add(
        "air_payloads",
        [air_payload(n, air_body(air_reading(HOUR, 9.0)), station=n) for n in (2, 5)],
    )
    download("air_stations.csv", "id,eoi,municipality\n2,NO1,Bergen\n")
    source = download("raw/2_2024.csv.gz", f"{HEADER}\n40,True,NO2,2,{HOUR}\n")

    def run(traffic_station_lines):
        download("traffic_stations.csv", f"id,municipality\n{traffic_station_lines}")
        imported_df = imports.import_air_archive(
            spark, source, f"{source}/raw", archive.dir, landing.dir
        )
        return rows(
            imported_df,
            "saved_id",
            "id",
            "network",
            "point_id",
            "municipality",
            "value",
        )

    expected = [
        (2, AIR_ID_ORIGIN - 2, "air", "NO1", "4601", 40),
        (5, AIR_ID_ORIGIN - 5, None, None, None, 9),
    ]
    assert run("0,301\n1,301\n") == run("0,301\n1,301\n2,301\n5,301\n") == expected
    assert read_report(landing.dir, "air_readings_without_station", "saved_id") == [
        ("5",)
    ]
    panel_df = municipal_environment_panel(spark, landing.dir)
    assert rows(panel_df.filter("mean_no2 IS NOT NULL"), "munid", "mean_no2") == [
        (4601, 40)
    ]

    entries = [
        {"target": "air_payloads", "payload_id": n, "id": station_id}
        for n, station_id in ((8, 2), (9, AIR_ID_ORIGIN - 2))
    ]
    imports.import_responses(
        spark, download("log/1.jsonl", "\n".join(map(json.dumps, entries))), landing.dir
    )
    responses = rows(read_table(spark, landing.dir, "air_payloads"), "payload_id", "id")
    assert responses == [
        (n, AIR_ID_ORIGIN - (5 if n == 5 else 2)) for n in (2, 5, 8, 9)
    ]
