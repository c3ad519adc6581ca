"""Tests for traffic analyses and exports against small, hand-computed cases. All input is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from skerry.plans import traffic
from skerry.sources.traffic import FINE_BINS, LONG_BIN, SHORT_BIN
from tests.builders import node, station_row, traffic_body, traffic_payload
from tests.support import at, read_csv_rows, rows, stopped_at_commit


def land_traffic_hours(landing, records):
    """Append (station ID, time, volume) records to `traffic_hours` with full coverage."""
    landing.add(
        "traffic_hours",
        [(line_no, *record, 1.0) for line_no, record in enumerate(records)],
    )


def land_traffic_bins(landing, records, first_line=0):
    """Append (UTC hour, length bin, volume) records to `length_lines` for station 1."""
    lines = (f"1,{hour}:00Z,{label},{volume},1.0" for hour, label, volume in records)
    landing.add("length_lines", enumerate(lines, start=first_line))


def test_heavy_vehicle_share_aggregates_latest_coarse_bins_by_local_month(
    spark, landing
):
    jan_hour = "2024-01-31T22"
    feb_hour = "2024-01-31T23"
    incomplete_hour = "2024-02-01T00"
    records = [
        (jan_hour, SHORT_BIN, 0),
        (jan_hour, LONG_BIN, 0),
        (incomplete_hour, SHORT_BIN, 9),
        (incomplete_hour, LONG_BIN, ""),
    ]
    records += [
        (feb_hour, LONG_BIN, 99),
        (feb_hour, LONG_BIN, 1),
        (feb_hour, SHORT_BIN, 3),
        (feb_hour, FINE_BINS[0], 1),
    ]
    land_traffic_bins(landing, records)
    assert rows(traffic.heavy_vehicle_share(spark, landing.dir)) == [
        (1, date(2024, 1, 1), 1, 0, 0, None),
        (1, date(2024, 2, 1), 1, 3, 1, 0.25),
    ]


def test_bin_reconciliation_reports_only_mismatched_hours(spark, landing):
    coarse_rows = [
        (f"2024-01-01T0{n}", label, 5)
        for n in range(4)
        for label in (SHORT_BIN, LONG_BIN)
    ]
    fine_rows = [
        (f"2024-01-01T0{n}", label, volume)
        for n, volume in [(0, 1), (3, 2)]
        for label in FINE_BINS
    ]
    land_traffic_bins(landing, coarse_rows + fine_rows)
    land_traffic_hours(
        landing,
        [
            (1, at("2024-01-01", n), volume)
            for n, volume in [(0, 3), (0, 10), (1, 11), (3, 10)]
        ],
    )
    assert rows(traffic.length_bin_reconciliation(spark, landing.dir)) == [
        (1, at("2024-01-01", 1), 11, 10, 5, None),
        (1, at("2024-01-01", 2), None, 10, 5, None),
        (1, at("2024-01-01", 3), 10, 10, 5, 10),
    ]


def test_anomaly_detection_interpolates_medians_and_requires_ten_observations(
    spark, landing
):
    weekdays = [
        at("2024-01-01T07", 24 * day) for day in (0, 1, 2, 3, 4, 7, 8, 9, 10, 11)
    ]
    readings = list(zip(weekdays, [0, 500, *range(100, 108)], strict=True))
    land_traffic_hours(
        landing,
        [(1, *reading) for reading in readings]
        + [(2, *reading) for reading in readings[:9]],
    )
    assert rows(traffic.traffic_anomalies(spark, landing.dir)) == [
        (1, weekdays[0], 0, 103.5, 2.5, "low"),
        (1, weekdays[1], 500, 103.5, 2.5, "high"),
    ]


def test_thirtieth_highest_hour_breaks_ties_by_time(spark, landing):
    friday = "2024-01-04T23"
    two_days = [(1, at(friday, n), 10 if n < 24 else 5) for n in range(48)]
    land_traffic_hours(landing, two_days + [(2, at(friday, n), 1) for n in range(29)])
    assert rows(traffic.traffic_average_daily(spark, landing.dir)) == [
        (1, 2024, 2, 180, 240, 120, 5, at(friday, 29)),
        (2, 2024, 1, 24, 24, None, None, None),
    ]


def test_growth_index_ignores_new_stations_and_carries_forward_over_missing_month(
    spark, landing
):
    landing.add("stations", [station_row(1), station_row(2)])
    days = [
        (1, "2024-01-09T23", 1),
        (1, "2024-02-09T23", 2),
        (2, "2024-02-09T23", 100),
        (1, "2024-04-09T22", 4),
    ]
    land_traffic_hours(
        landing,
        [
            (station_id, at(start, n), volume)
            for station_id, start, volume in days
            for n in range(24)
        ],
    )
    assert rows(traffic.traffic_growth_index(spark, landing.dir)) == [
        (date(2024, 1, 1), 0, None, 100),
        (date(2024, 2, 1), 1, 2, pytest.approx(200)),
        (date(2024, 4, 1), 0, None, pytest.approx(200)),
    ]


def test_weekly_profile_counts_both_occurrences_of_repeated_dst_hour(spark, landing):
    volumes = {
        "2023-10-29T00": 10,
        "2023-10-29T01": 20,
        "2023-11-05T01": 90,
        "2023-11-12T01": 0,
        "2023-10-30T07": 10,
    }
    land_traffic_hours(
        landing,
        [
            *((1, at(hour), volume) for hour, volume in volumes.items()),
            (2, at("2023-10-30T07"), 0),
        ],
    )
    assert rows(traffic.traffic_weekly_profile(spark, landing.dir)) == [
        (1, 1, 8, 1, 10, 10, 0.25),
        (1, 7, 2, 4, 30, 15, 0.75),
        (2, 1, 8, 1, 0, 0, None),
    ]


def test_length_upsert_is_incremental_and_idempotent(spark, landing, out):
    def run():
        return rows(
            traffic.traffic_length_upsert(spark, landing.dir, out),
            "length",
            "volume",
            "origin",
        )

    land_traffic_bins(
        landing, [("2024-01-01T00", SHORT_BIN, 1), ("2024-01-01T00", LONG_BIN, 2)]
    )
    bin_updates = [{LONG_BIN: 9}, {LONG_BIN: None, FINE_BINS[0]: 4, None: 5}]
    body = traffic_body(
        *(node("2024-01-01T01:00:00+01:00", 0, bins=bins) for bins in bin_updates)
    )
    landing.add("traffic_payloads", [traffic_payload(1, body)])
    with stopped_at_commit(2):
        run()
    expected = [
        (SHORT_BIN, 1, "stored"),
        (LONG_BIN, None, "replaced"),
        (FINE_BINS[0], 4, "inserted"),
    ]
    assert run() == expected
    initial_files = set(Path(out, "traffic_lengths_merged").rglob("*.parquet"))
    assert (
        run() == expected
        and set(Path(out, "traffic_lengths_merged").rglob("*.parquet")) == initial_files
    )
    assert rows(
        spark.read.parquet(f"{out}/quarantine/unkeyed_length_rows.parquet"), "volume"
    ) == [(5,)]
    land_traffic_bins(landing, [("2024-01-01T00", SHORT_BIN, 8)], first_line=2)
    assert run() == [(SHORT_BIN, 8, "stored"), *expected[1:]]


def test_csv_export_is_append_only_and_recovers_from_interruption(spark, landing, out):
    land_traffic_hours(landing, [(1, at("2023-10-29T00"), 3), (1, None, None)])
    land_traffic_bins(landing, [("2023-10-29T00", SHORT_BIN, 3)])
    with stopped_at_commit(3):
        traffic.traffic_csv_export(spark, landing.dir, out)
    initial_files = set(Path(out, "aggvol.csv").glob("part-*"))
    summer_time = "2023-10-29T02:00:00+02:00"
    winter_time = "2023-10-29T02:00:00+01:00"
    landing.add(
        "traffic_payloads",
        [traffic_payload(1, traffic_body(node(winter_time, 4, 12.5, {LONG_BIN: 4})))],
    )
    for _ in range(2):
        assert rows(traffic.traffic_csv_export(spark, landing.dir, out)) == [
            ("aggvol", 1, None, None, None, 1),
            ("aggvol", 1, winter_time, None, 4, 0.125),
            ("aggvol", 1, summer_time, None, 3, 1),
            ("lengthvol", 1, winter_time, LONG_BIN, 4, 1),
            ("lengthvol", 1, summer_time, SHORT_BIN, 3, 1),
        ]
    assert set() < initial_files < set(Path(out, "aggvol.csv").glob("part-*"))
    assert [record["length"] for record in read_csv_rows(f"{out}/lengthvol.csv")] == [
        SHORT_BIN,
        LONG_BIN,
    ]
