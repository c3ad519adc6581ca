import json

import pytest

from skerry.cli import build_parser, main
from skerry.jobs import JOBS
from skerry.plans.imports.station_ids import AIR_ID_ORIGIN
from skerry.sources.tables import read_table
from tests.builders import station_row
from tests.support import at, read_csv_rows, read_report, rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_passes_options_to_job_and_exports_result(spark, landing, out):
    landing.add("stations", [station_row(4), station_row(9)])
    main(
        [
            "traffic_resume_from_index",
            landing.dir,
            out,
            "--start-index",
            "1",
            "--as-of",
            "2024-01-02",
            "--window-hours",
            "6",
        ]
    )
    expected = {"list_index": "1", "id": "9", "point_id": "P9", "windows": "4"}
    assert read_csv_rows(f"{out}/results/traffic_resume_from_index.csv") == [expected]


def test_runs_streaming_job(spark, landing, out):
    landing.add("traffic_hours", [(1, 7, at("2024-01-01"), 12, 1.0)])
    main(["stream_traffic_daily", landing.dir, out, "--max-files", "1", "--export"])
    assert [
        record["volume"]
        for record in read_csv_rows(f"{out}/results/stream_traffic_daily.csv")
    ] == ["12"]


def test_builds_stations_table_for_initial_download_from_registry_pages(
    spark, landing, out, tmp_path
):
    start_time = "2024-01-01T01:00:00+01:00"
    end_time = "2024-01-06T00:00:00+01:00"
    time_span = {"firstData": start_time, "latestData": {"volumeByHour": end_time}}
    station = {
        "id": "P",
        "location": {"municipality": {"number": 301}},
        "dataTimeSpan": time_span,
    }
    pages = {
        "traffic": {"data": {"trafficRegistrationPoints": [station]}},
        "air": [{"id": 9, "latitude": 60.5}],
    }
    landing.add(
        "registry_pages",
        [(n, feed, json.dumps(page)) for n, (feed, page) in enumerate(pages.items())],
    )
    new_data_dir = str(tmp_path / "fresh")
    main(["traffic_stations", landing.dir, out])
    main(["air_stations", landing.dir, out])
    main(["import_stations", out, new_data_dir])
    stations = rows(
        read_table(spark, new_data_dir, "stations"),
        "id",
        "network",
        "kind",
        "municipality",
        "lat",
    )
    assert stations == [
        (AIR_ID_ORIGIN - 9, "air", None, None, 60.5),
        (0, "traffic", "VEHICLE", "0301", None),
    ]
    windows = rows(JOBS["traffic_request_windows"](spark, new_data_dir), "window_start")
    assert windows == [(at("2024-01-01"),), (at("2024-01-01", 100),)]


def test_missing_column_is_reported_and_can_be_resolved_by_alias(spark, download, out):
    source = download(
        "traffic_stations.csv",
        "id,agency_id,name,municipality,lat,lon,firsttime,lasthour,bike\n4,P,,,,,,,\n",
    )
    main(["import_stations", source, out])
    assert read_report(out, "absent_station_columns", "network", "column") == [
        ("traffic", "point_id")
    ]
    main(
        [
            "import_stations",
            source,
            out,
            "--traffic-headers",
            "point_id=other",
            "point_id=agency_id",
        ]
    )
    assert rows(read_table(spark, out, "stations"), "id", "point_id") == [(4, "P")]
    assert read_report(out, "absent_station_columns") == []
    with pytest.raises(ValueError, match="no column code"):
        main(["import_stations", source, out, "--traffic-headers", "code=agency_id"])


def test_job_accepts_multiple_input_paths():
    args = build_parser().parse_args(
        ["sync_traffic_files", "totals.csv", "lengths.csv", "data"]
    )
    assert (args.totals_path, args.lengths_path, args.out_dir) == (
        "totals.csv",
        "lengths.csv",
        "data",
    )


def test_import_does_not_overwrite_existing_landing_table(spark, landing, tmp_path):
    (tmp_path / "old.csv").write_text("a line\n")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["import", "length_lines", f"{tmp_path}/old.csv", landing.dir])


def test_plans_initial_download_from_list_and_date_options(spark, landing, out):
    date_args = ["--first-day", "2024-02-29", "--last-day", "2024-02-29"]
    main(["unit_request_plan", landing.dir, out, "--countries", "X", "Y", *date_args])
    requests = sorted(
        tuple(record.values())
        for record in read_csv_rows(f"{out}/results/unit_request_plan.csv")
    )
    assert requests == [
        (country, "2024-02-29", "202402290000", "202403010000", "0", "missing")
        for country in "XY"
    ]


def test_rejects_invalid_option_value():
    with pytest.raises(SystemExit):
        main(["population_by_age", "in", "out", "--anchor", "soon"])
