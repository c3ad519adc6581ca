"""Tests for importing downloaded files into landing tables. All input, valid or malformed, is synthetic."""

import json
from datetime import date

import pytest

from skerry.plans import imports
from skerry.plans.air import air_payload_readings
from skerry.plans.imports.station_ids import AIR_ID_ORIGIN
from skerry.plans.power import unit_generation_long
from skerry.plans.statistics import population_by_age
from skerry.sources.tables import read_table
from tests.builders import air_body, air_reading
from tests.support import at, read_report, rows


def test_imported_population_checkpoints_feed_population_by_age(
    spark, download, landing
):
    lines = [
        "Region,age,ContentsCode,year,population",
        "0301,105+,P,2020,7",
        "0301,000",
        "0301,001,P,2020,10301,002",
    ]
    download("a b/2020.csv.gz", "\n".join(lines))
    source_dir = download(
        "segment=x%2Fy/odd/2021.csv",
        "07459,Tid,ContentsCode,Alder,Region\n.,2021, P ,,0301\n",
    )
    for _ in range(2):
        cells = rows(
            imports.import_population_checkpoints(spark, source_dir, landing.dir)
        )
        assert cells == [
            ("a b", "0301", "105+", "P", 2020, 7),
            ("x/y", "0301", "", " P ", 2021, None),
        ]
    assert read_report(landing.dir, "broken_checkpoints", "line", "fault") == [
        (lines[2], "short"),
        (lines[3], "overlong"),
    ]
    assert rows(population_by_age(spark, landing.dir)) == [(2020, 301, 105, 7)]
    with pytest.raises(ValueError, match="2022.csv .* no header Tid/year"):
        imports.import_population_checkpoints(
            spark, download("a b/2022.csv", "Region,population\n"), landing.dir
        )


def test_response_import_is_idempotent_and_preserves_bodies_exactly(
    spark, download, out
):
    body = air_body(air_reading("2024-01-01T00:00Z", 4)) + "\r\n"
    entries = [
        {"file": "a"},
        {"file": "empty", "size": 0},
        {"http_status": None},
        {"file": "late"},
    ]
    request = {"target": "air_payloads", "id": 1, "year": 2024, "http_status": 200}
    download(
        "log/1.jsonl",
        "".join(
            json.dumps(request | {"payload_id": n} | e) + "\n"
            for n, e in enumerate(entries)
        ),
    )
    for name, text in {
        "log/2.jsonl": "{torn",
        "bodies/a": body,
        "bodies/empty": "",
        "bodies/stray": "x",
    }.items():
        source_dir = download(name, text)
    assert rows(imports.import_responses(spark, source_dir, out), "payload_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert read_report(out, "absent_files", "file") + read_report(
        out, "unlogged_files", "file"
    ) == [("late",), ("stray",)]
    assert read_report(out, "unreadable_log_lines", "line") == [("{torn",)]

    imports.import_responses(spark, download("bodies/late", "\ufeff[{"), out)
    payloads = rows(read_table(spark, out, "air_payloads"), "payload_id", "body")
    assert payloads == [(0, body), (1, ""), (2, None), (3, "\ufeff[{")]
    assert rows(air_payload_readings(spark, out), "value") == [(4,)]


def test_wide_files_are_imported_as_frames_and_unreadable_files_are_reported(
    spark, download, out
):
    text = ',Hydro,Wind\r\n,"G, 1",\r\n2024-01-01 01:00:00+01:00,12.5,\r\n'
    download("frame_id=1/country=X/day=2024-01-01/a.csv", text)
    download("frame_id=2/country=X/day=2024-01-02/a.csv", text + "2024-01-01 02:0")
    download("frame_id=3/country=X/day=2024-01-03/a.csv", "Service unavailable")
    source_dir = download("country=X/a.csv", text)
    for _ in range(2):
        frames = rows(
            imports.import_unit_frames(spark, source_dir, out),
            "frame_id",
            "country",
            "day",
            "labels",
        )
        assert frames == [(1, "X", date(2024, 1, 1), [["Hydro", "G, 1"], ["Wind", ""]])]
    assert read_report(out, "unreadable_frames", "fault") == [
        ("no_header",),
        ("path",),
        ("ragged",),
    ]
    assert rows(
        unit_generation_long(spark, out), "datetime", "generation_unit", "generation_mw"
    ) == [(at("2024-01-01"), "G, 1", 12.5), (at("2024-01-01"), "Unknown", None)]


def test_station_ids_are_unique_and_stable_across_imports(spark, download, landing):
    code_lists = {
        "2019-01-01": "0101,Nes\n0301,Old",
        "2020-01-01": "3040,Nes\n3034,Nes",
    }
    landing.add(
        "lookup_docs",
        [(f"codes_at_{day}", f"code,name\n{text}") for day, text in code_lists.items()],
    )
    download(
        "counters.csv",
        'id,code,name,municipality,bike\n1,P," a,\n""b"" ",301.0,True\n2,Q,,,False\n',
    )

    def run_import(air_station_lines):
        source_dir = download(
            "air_stations.csv", f"id,municipality\n{air_station_lines}"
        )
        stations_df = imports.import_stations(
            spark, source_dir, landing.dir, traffic_file="counters.csv"
        )
        return rows(
            stations_df, "network", "saved_id", "id", "municipality", "kind", "name"
        )

    initial_rows = run_import("2,Nes\n7,Nowhere\n")
    assert initial_rows == [
        ("air", 2, AIR_ID_ORIGIN - 2, "3034", None, None),
        ("air", 7, AIR_ID_ORIGIN - 7, None, None, None),
        ("traffic", 1, 1, "0301", "BICYCLE", ' a,\n"b" '),
        ("traffic", 2, 2, None, "VEHICLE", None),
    ]
    assert read_report(landing.dir, "air_stations_without_municipality", "place") == [
        ("Nowhere",)
    ]
    assert run_import("1,Old\n2,Nes\n7,Nowhere\n") == [
        ("air", 1, AIR_ID_ORIGIN - 1, "0301", None, None),
        *initial_rows,
    ]
    download("counters.csv", "id\n1\n2\n7\n7\n")
    assert run_import("2,Nes\n7,Nowhere\n")[:2] == initial_rows[:2]
    expected_ids = [AIR_ID_ORIGIN - 7, AIR_ID_ORIGIN - 2, 1, 2, 7]
    assert rows(read_table(spark, landing.dir, "stations"), "id") == [
        (station_id,) for station_id in expected_ids
    ]
    assert read_report(landing.dir, "repeated_station_ids", "network", "saved_id") == [
        ("traffic", "7")
    ]


def test_station_import_rejects_renumbering_ids_used_by_existing_readings(
    spark, download, landing
):
    landing.add("air_hours", [(2, 2024, "NO2", None, 1.0, True)])
    with pytest.raises(ValueError, match="under their saved ids"):
        imports.import_stations(
            spark, download("air_stations.csv", "id\n2\n"), landing.dir
        )


def test_cubes_are_read_by_header_from_plain_and_compressed_files(spark, download, out):
    download(
        "07459/2019 [old].csv",
        '"Region","Alder","Tid","07459"\r\n"0301","105+","2019",.\r\n',
    )
    download(
        "07459/year=2020.csv.gz",
        "07459,Tid,Region,Alder\n7,2020,0301,000\n8,2020,0301,0019,2020\n",
    )
    source_dir = download(
        "people/2020.txt",
        "Region,age,ContentsCode,year,population\n0301,000,P,2020,7\n",
    )
    assert rows(imports.import_cubes(spark, source_dir, out)) == [
        ("07459", "", "0301", "000", "", "", "2020", "7"),
        ("07459", "", "0301", "105+", "", "", "2019", "."),
        ("people", "", "0301", "000", "", "P", "2020", "7"),
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine/cube_files.parquet"), "line") == [
        ("8,2020,0301,0019,2020",)
    ]
    expected_errors = {
        "Region,Tid\n0301,2021\n": "people/population",
        "notes\n": "no header Tid",
        "Tid,07459\n": "its cube",
    }
    for content, expected_error in expected_errors.items():
        with pytest.raises(ValueError, match=f"other.csv .*{expected_error}"):
            imports.import_cubes(spark, download("people/other.csv", content), out)


def test_cells_are_deduplicated_across_header_formats_and_conflicts_are_reported(
    spark, download, landing
):
    download(
        "s/a.csv",
        "Region,age,ContentsCode,year,population\n0301,000,P,2020,7\n0301,001,P,2020,1\n",
    )
    source_dir = download(
        "s/b.csv",
        "07459,Tid,ContentsCode,Alder,Region\n7,2020,P,000,0301\n2,2020,P,001,0301\n",
    )
    imports.import_population_checkpoints(spark, source_dir, landing.dir)
    assert rows(population_by_age(spark, landing.dir), "age", "population") == [
        (0, 7),
        (1, 2),
    ]
    conflicts = read_report(
        landing.dir, "conflicting_cells", "file", "alder", "value", "kept"
    )
    assert conflicts == [("s/a.csv", "001", "1", "2"), ("s/b.csv", "001", "2", "2")]


def test_suspect_response_bodies_are_reported_and_imported_once_valid(
    spark, download, out
):
    files = [
        ("gone", 0),
        ("twin", 1),
        ("x/twin", 1),
        ("half", 5),
        ("empty", 0),
        ("begun", 3),
        ("deep", 1),
        ("long", 1),
    ]
    entries = [(n, *file) for n, file in enumerate(files)] + [
        (8, "x/twin", 1),
        (8, "y/twin", 1),
    ]
    lines = (
        json.dumps({"target": "air_payloads", "payload_id": n, "file": f, "size": size})
        for n, f, size in entries
    )
    source_dir = download("log/1.jsonl", "\n".join(lines))
    bodies = {
        "x/twin": "x",
        "y/twin": "y",
        "half": "12",
        "empty": "",
        "begun": "",
        "a b/100%/deep": "d",
        "long": "12",
    }
    for name, body in bodies.items():
        download(f"bodies/{name}", body)

    def import_and_read_payloads():
        imports.import_responses(spark, source_dir, out)
        return rows(read_table(spark, out, "air_payloads"), "payload_id", "body")

    assert import_and_read_payloads() == [(2, "x"), (4, ""), (6, "d")]
    assert read_report(out, "absent_files", "file") == [("gone",)]
    assert read_report(out, "doubtful_files", "payload_id", "fault") == [
        ("1", "ambiguous_name"),
        ("3", "half_written"),
        ("4", "empty"),
        ("5", "half_written"),
        ("7", "oversized"),
        *[("8", "logged_twice")] * 2,
    ]
    download("bodies/half", "12345")
    assert import_and_read_payloads() == [(2, "x"), (3, "12345"), (4, ""), (6, "d")]


def test_first_data_row_without_timestamp_is_not_parsed_as_header(spark, download, out):
    data_lines = ",5\n2024-01-01T01:00Z,6\n"
    files = {
        "1/a": f",Hydro\n,G1\n{data_lines}",
        "2/a": f"datetime,Hydro\ndatetime,G1\n{data_lines}",
        "2/0": ",Old\n",
        "3/a": "",
    }
    for name, text in files.items():
        source_dir = download(f"country=X/day=2024-01-01/frame_id={name}.csv", text)
    expected_frame = [["Hydro", "G1"]], [["5"], ["6"]]
    assert rows(
        imports.import_unit_frames(spark, source_dir, out),
        "frame_id",
        "labels",
        "hours.cells",
    ) == [(2, *expected_frame)]
    assert read_report(out, "unreadable_frames", "fault") == [
        ("doubtful_header",),
        ("empty",),
        ("repeated_frame",),
    ]
    explicit_header_df = imports.import_unit_frames(
        spark, source_dir, out, header_lines=2
    )
    assert rows(explicit_header_df, "frame_id", "labels", "hours.cells") == [
        (1, *expected_frame),
        (2, *expected_frame),
    ]
