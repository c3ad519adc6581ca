"""Tests for traffic jobs against small, hand-computed cases. All input, valid or corrupt, is synthetic."""

import json
from datetime import date

import pytest

from skerry.plans import traffic
from skerry.plans.traffic.stations import parse_listed_points, load_traffic_stations
from skerry.sources.tables import read_table
from skerry.sources.traffic import LENGTH_BINS
from tests.builders import (
    code_change_row,
    node,
    station_row,
    traffic_body,
    traffic_payload,
)
from tests.support import (
    assert_same_table,
    at,
    read_csv_rows,
    read_report,
    rows,
    stopped_at_commit,
)

MIDNIGHT = "2024-01-01T01:00:00+01:00"
ONE_OCLOCK = "2024-01-01T02:00:00+01:00"


def at_hour(offset):
    return at("2024-01-01", offset)


def station_listing_page(page_id, *points):
    return (
        page_id,
        "traffic",
        json.dumps({"data": {"trafficRegistrationPoints": points}}),
    )


def with_line_numbers(records):
    return [(line_no, *record) for line_no, record in enumerate(records, start=1)]


def test_stations_get_sequential_ids_across_pages_and_round_trip(spark, landing, out):
    retired_point = {
        "id": "A",
        "name": ' Bridge, "north" ',
        "operationalStatus": "RETIRED",
        "dataTimeSpan": {"firstData": MIDNIGHT},
    }
    bicycle_point = {
        "id": "B",
        "name": "",
        "trafficRegistrationType": "BICYCLE",
        "dataTimeSpan": {"firstData": "unknown"},
    }
    landing.add(
        "registry_pages",
        [
            station_listing_page(90, bicycle_point, None),
            (50, "traffic", '{"data": {'),
            station_listing_page(7, retired_point),
        ],
    )
    stations_df = traffic.traffic_stations(spark, landing.dir, out)
    assert rows(
        stations_df, "id", "point_id", "name", "firsttime", "bike", "retired"
    ) == [
        (0, "A", ' Bridge, "north" ', at_hour(0), False, True),
        (1, "B", "", None, True, False),
        (2, None, None, None, False, False),
    ]
    assert_same_table(
        load_traffic_stations(spark, out),
        parse_listed_points(read_table(spark, landing.dir, "registry_pages")),
    )


def test_station_refresh_preserves_ids_when_listing_is_reordered(spark, landing, out):
    existing_stations = [
        station_row(station_id, name=None, lat=None, lon=None)
        for station_id in (1, 2, 3)
    ]
    landing.add(
        "stations",
        [*existing_stations, station_row(4, point_id=None), station_row(50, "air")],
    )
    points = [
        {"id": "N2"},
        {"id": "P2"},
        {"id": "P1"},
        {"id": "N1"},
        {"id": "P2", "name": "Renamed"},
        {},
    ]
    landing.add("registry_pages", [station_listing_page(1, *points)])
    merged = rows(
        traffic.station_refresh_merge(spark, landing.dir, out),
        "id",
        "point_id",
        "listed_id",
        "status",
    )
    assert merged == [
        (1, "P1", 2, "same"),
        (2, "P2", 4, "changed"),
        (3, "P3", None, "unlisted"),
        (4, None, None, "unlisted"),
        (51, "N2", 0, "new"),
        (52, "N1", 3, "new"),
    ]
    landing.add("registry_pages", [station_listing_page(2, *reversed(points))])
    assert rows(
        traffic.station_refresh_merge(spark, landing.dir, out), "id", "point_id"
    ) == [row[:2] for row in merged]


def test_resume_index_counts_only_stations_with_valid_start_time(spark, landing):
    start_times = {3: MIDNIGHT, 5: "junk", 8: MIDNIGHT, 9: "2030-01-01T00:00Z"}
    landing.add(
        "stations",
        [
            station_row(station_id, firsttime=start)
            for station_id, start in start_times.items()
        ],
    )
    remaining_df = traffic.traffic_resume_from_index(
        spark, landing.dir, start_index=1, as_of=at_hour(201)
    )
    assert rows(remaining_df) == [(1, 8, "P8", 3), (2, 9, "P9", 0)]


def test_pending_windows_have_no_stored_rows_or_successful_response(
    spark, landing, out
):
    landing.add(
        "stations",
        [
            station_row(1),
            station_row(2, firsttime="2024-01-01T00:30Z", lasttime="2024-01-06T00:00Z"),
        ],
    )
    landing.add(
        "traffic_hours",
        with_line_numbers(
            [
                (1, at_hour(100), None, None),
                (1, None, 5, 1.0),
                (2, at_hour(100), 1, 1.0),
            ]
        ),
    )
    attempts = [
        (1, traffic_body(), 200, 2),
        (2, '{"errors": []}', 200, 3),
        (3, None, 500, 3),
        (3, None, 500, 3),
    ]
    landing.add(
        "traffic_payloads",
        [
            traffic_payload(n, body, status, window=window)
            for n, body, status, window in attempts
        ],
    )
    pending_df = traffic.traffic_pending_windows(
        spark, landing.dir, out, as_of=at_hour(400)
    )
    assert rows(pending_df, "id", "window_start", "attempts") == [
        (1, at_hour(0), 0),
        (1, at_hour(300), 2),
        (2, at_hour(100.5), 0),
    ]


def test_totals_are_loaded_once_per_request(spark, landing, out):
    body = traffic_body(
        node(MIDNIGHT, 40, 50.0),
        node(ONE_OCLOCK, 0),
        {"from": "junk", "total": None},
        None,
    )
    landing.add(
        "traffic_payloads",
        [
            traffic_payload(1, body),
            traffic_payload(1, body),
            traffic_payload(2, body[:-1], window=1),
        ],
    )
    expected = [
        (1, None, None, None),
        (1, None, None, None),
        (1, at_hour(0), 40, 0.5),
        (1, at_hour(1), 0, 1.0),
    ]
    assert rows(traffic.traffic_hourly_totals(spark, landing.dir, out)) == expected
    assert rows(traffic.traffic_hourly_totals(spark, landing.dir, out)) == expected
    assert read_report(
        out, "traffic_hourly_totals_failed_responses", "payload_id", "status"
    ) == [("2", "malformed")]

    landing.add(
        "traffic_payloads",
        [traffic_payload(3, traffic_body(node(ONE_OCLOCK, 9)), window=1)],
    )
    assert rows(traffic.traffic_hourly_totals(spark, landing.dir, out)) == [
        *expected,
        (1, at_hour(1), 9, 1.0),
    ]


def test_only_hours_without_bins_are_padded_with_null_rows(spark, landing, out):
    body = traffic_body(
        node(MIDNIGHT, 5, bins={"[5.6,7.6)": 3, None: 2}), node(ONE_OCLOCK, 5)
    )
    landing.add("traffic_payloads", [traffic_payload(1, body)])
    assert rows(
        traffic.traffic_hourly_by_length(spark, landing.dir, out),
        "time",
        "length",
        "volume",
    ) == [
        (at_hour(0), None, 2),
        (at_hour(0), "[5.6,7.6)", 3),
        *[(at_hour(1), label, None) for label in sorted(LENGTH_BINS)],
    ]
    assert {
        record["length"]
        for record in read_csv_rows(f"{out}/traffic_hourly_by_length.csv")
    } == {"", *LENGTH_BINS}


def test_full_load_resumes_after_partial_run_and_interrupted_commit(
    spark, landing, out
):
    body = traffic_body(node(MIDNIGHT, 4), node(ONE_OCLOCK, 6, bins={"[...,5.6)": 6}))
    landing.add("stations", [station_row(1), station_row(2)])
    responses = [
        (1, body, 1, 0),
        (2, traffic_body(), 1, 1),
        (3, body, 1, 5),
        (4, body, 2, 1),
    ]
    landing.add(
        "traffic_payloads",
        [
            traffic_payload(n, text, station=s, window=window)
            for n, text, s, window in responses
        ],
    )

    def run(**options):
        return rows(
            traffic.traffic_full_load(
                spark, landing.dir, out, as_of=at_hour(200), **options
            )
        )

    second_station_summary = (2, 2, 1, 2, 8, 10, at_hour(1))
    assert run(start_index=1) == [second_station_summary]
    with stopped_at_commit():
        run()
    assert run() == [(1, 2, 2, 2, 8, 10, at_hour(1)), second_station_summary]


@pytest.mark.parametrize(
    "job", ["traffic_hourly_totals", "traffic_hourly_by_length", "traffic_full_load"]
)
def test_successful_retry_after_error_body_matches_fresh_run(spark, landing, out, job):
    load = getattr(traffic, job)
    landing.add("stations", [station_row(1)])
    landing.add(
        "traffic_payloads", [traffic_payload(1, '{"errors": [{"message": "busy"}]}')]
    )
    before_retry = rows(load(spark, landing.dir, out))
    landing.add(
        "traffic_payloads", [traffic_payload(2, traffic_body(node(MIDNIGHT, 4)))]
    )
    assert (
        rows(load(spark, landing.dir, out))
        == rows(load(spark, landing.dir))
        != before_retry
    )


def test_deduplication_accounts_for_every_row(spark, landing, out):
    records = [
        (1, at_hour(0), 5, 1.0),
        (1, at_hour(0), None, 1.0),
        (1, at_hour(1), 7, None),
        (1, at_hour(1), 7, None),
        (1, None, 3, 1.0),
    ]
    landing.add("traffic_hours", with_line_numbers(records))
    deduplicated = rows(traffic.traffic_hours_dedup(spark, landing.dir, out))
    assert deduplicated == [
        (1, at_hour(0), None, 1.0, 2, True),
        (1, at_hour(1), 7, None, 2, False),
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine/untimed_hours.parquet")) == [
        (5, 1, None, 3, 1.0)
    ]


def test_upsert_recovers_from_interruption_and_is_idempotent(spark, landing, out):
    landing.add(
        "traffic_hours",
        with_line_numbers([(1, at_hour(-5000), 1, 1.0), (1, at_hour(0), 2, 1.0)]),
    )
    body = traffic_body(
        node(MIDNIGHT, None, None),
        node(ONE_OCLOCK, 8),
        node(ONE_OCLOCK, 7),
        node(None, 3),
    )
    landing.add("traffic_payloads", [traffic_payload(5, body)])
    with stopped_at_commit(2):
        traffic.traffic_hours_upsert(spark, landing.dir, out)
    expected = [
        (1, at_hour(-5000), 1, 1.0, "stored"),
        (1, at_hour(0), None, None, "replaced"),
        (1, at_hour(1), 7, 1.0, "inserted"),
    ]
    assert rows(traffic.traffic_hours_upsert(spark, landing.dir, out)) == expected

    landing.add(
        "traffic_payloads",
        [traffic_payload(4, traffic_body(node(ONE_OCLOCK, 99)), window=1)],
    )
    assert rows(traffic.traffic_hours_upsert(spark, landing.dir, out)) == expected
    assert rows(
        spark.read.parquet(f"{out}/quarantine/untimed_incoming_hours.parquet"), "volume"
    ) == [(3,)]

    landing.add(
        "traffic_hours", [(3, 1, at_hour(1), 5, 1.0), (4, 1, at_hour(2), 6, 1.0)]
    )
    expected_late_rows = [
        (1, at_hour(1), 7, 1.0, "replaced"),
        (1, at_hour(2), 6, 1.0, "stored"),
    ]
    assert (
        rows(traffic.traffic_hours_upsert(spark, landing.dir, out))
        == expected[:2] + expected_late_rows
    )


def test_every_line_is_repaired_or_quarantined(spark, landing, out):
    valid = [f"7,{MIDNIGHT},[5.6,7.6),12,1.0", "7,,None,,"]
    # Simulate the kinds of corruption caused by an interrupted append.
    malformed = [
        "",
        "id,time,length,volume,coverage",
        valid[0][:30],
        valid[0] * 2,
        f"{valid[0]} ",
        f"{valid[0]}\n",
    ]
    malformed += [
        "7,junk,None,1,1",
        "7,,None,-1,1",
        "7,,None,1,1.",
        "7,,,1,1",
        f"{'9' * 19},,None,,",
        "٧,,None,,",
    ]
    landing.add("length_lines", enumerate(valid + malformed))
    repaired = rows(traffic.length_lines_repair(spark, landing.dir, out))
    assert repaired == [
        (0, 7, at_hour(0), "[5.6,7.6)", 12, 1.0),
        (1, 7, None, None, None, None),
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine/length_lines.parquet")) == list(
        enumerate(malformed, start=2)
    )


@pytest.mark.parametrize(
    ("start", "length"), [("2023-10-28T22:00", 25), ("2024-03-30T23:00", 23)]
)
def test_daily_completeness_accounts_for_dst_transitions(spark, landing, start, length):
    full_day = [(1, at(start, offset), 1, 1.0) for offset in range(length)]
    landing.add(
        "traffic_hours",
        with_line_numbers(full_day + [(2, *record[1:]) for record in full_day[1:]]),
    )
    days = rows(
        traffic.traffic_daily_volumes(spark, landing.dir), "id", "hours", "complete"
    )
    assert days == [(1, length, True), (2, length - 1, False)]


def test_outage_detection_and_interpolation_handle_leading_and_trailing_gaps(
    spark, landing
):
    volumes = {0: None, 2: 10, 3: None, 6: 30, 7: 0, 9: None}
    landing.add(
        "traffic_hours",
        with_line_numbers(
            [
                *((1, at_hour(n), v, 1.0) for n, v in volumes.items()),
                (2, at_hour(0), None, None),
            ]
        ),
    )
    outages = rows(
        traffic.traffic_outages(spark, landing.dir),
        "id",
        "first_hour",
        "hours",
        "absent_hours",
    )
    assert outages == [
        (1, at_hour(0), 2, 1),
        (1, at_hour(3), 3, 2),
        (1, at_hour(8), 2, 1),
        (2, at_hour(0), 1, 0),
    ]
    interpolated = [
        volume
        for _, _, volume, _ in rows(
            traffic.traffic_gap_interpolation(spark, landing.dir)
        )
    ]
    assert interpolated == [None, None, 10, 15, 20, 25, 30, 0, 0, 0, None]


def test_national_total_includes_stations_with_unknown_region(spark, landing):
    landing.add("code_changes", [code_change_row(1, "0301", "3205", "2020-01-01")])
    landing.add(
        "stations",
        [
            station_row(1),
            station_row(2, municipality="301"),
            station_row(3, kind="BICYCLE"),
        ],
    )
    landing.add(
        "traffic_hours",
        with_line_numbers(
            [
                (station_id, at_hour(-1), 10**station_id, 0.5)
                for station_id in (1, 2, 3, 4)
            ]
        ),
    )
    totals_df = traffic.traffic_regional_totals(spark, landing.dir)
    assert rows(totals_df.select("month").distinct()) == [(date(2024, 1, 1),)]
    assert rows(totals_df, "level", "region", "volume") == [
        ("county", -1, 100),
        ("county", 32, 10),
        ("municipality", -1, 100),
        ("municipality", 3205, 10),
        ("nation", 0, 110),
    ]
