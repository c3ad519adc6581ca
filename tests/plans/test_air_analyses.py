"""Tests for air-quality and linked analyses against hand-computed results. All input is synthetic."""

import json

import pytest

import pyarrow.parquet as pq

from skerry.plans import air, linked
from skerry.plans.linked.triage import classify_air
from skerry.sources.tables import read_payloads
from tests.builders import (
    air_payload,
    single_centrality_document,
    code_change_row,
    population_cell,
    station_row,
)
from tests.support import at, rows


def at_hour(hour):
    return at("2024-01-01", hour)


def land_air_hours(landing, component, values, station_id=50):
    landing.add(
        "air_hours",
        [
            (station_id, 2024, component, at_hour(hour), value, True)
            for hour, value in values
        ],
    )


def test_wide_table_uses_max_valid_value_of_known_components(spark, landing):
    land_air_hours(landing, "PM2.5", [(0, 1.0), (0, 2.0), (1, -9900.0)])
    land_air_hours(landing, "NO", [(0, 0.0), (0, float("nan"))])
    land_air_hours(landing, "no2", [(0, 5.0), (2, 5.0)])
    wide_rows = rows(air.air_components_wide(spark, landing.dir))
    assert wide_rows == [(50, at_hour(0), None, 0, None, None, 2, None, None, None)]


def test_stuck_run_spans_year_boundary_but_ends_at_gap(spark, landing):
    land_air_hours(
        landing,
        "NO2",
        [(hour, 0.0) for hour in [*range(-3, 3), 0, *range(4, 9)]] + [(3, -1.0)],
    )
    assert rows(air.air_stuck_runs(spark, landing.dir)) == [
        (50, "NO2", at_hour(-3), at_hour(2), 6, 0)
    ]


def test_correlation_skips_lags_with_too_few_pairs(spark, landing):
    landing.add("stations", [station_row(1), station_row(50, "air")])
    landing.add(
        "traffic_hours", [(hour, 1, at_hour(hour), hour, 1.0) for hour in range(24)]
    )
    land_air_hours(landing, "NO2", [(hour + 1, 2.0 * hour + 1) for hour in range(24)])
    land_air_hours(landing, "O3", [(hour, 7.0) for hour in range(24)])
    assert rows(linked.air_traffic_correlation(spark, landing.dir)) == [
        (50, "NO2", 1, 1, 24, pytest.approx(1), 24, 11.5),
        (50, "O3", 0, 1, 24, None, 7, 11.5),
    ]


def test_environment_panel_joins_on_harmonised_municipality_codes(spark, landing):
    landing.add("code_changes", [code_change_row(1, "0301", "3205", "2020-01-01")])
    landing.add("lookup_docs", [single_centrality_document("3205", "02")])
    landing.add("cube_cells", [population_cell("3205", "000", 2024, "9")])
    monitors = [
        station_row(50, "air", municipality="3205"),
        station_row(51, "air", municipality="1103"),
    ]
    landing.add("stations", [station_row(1), station_row(2, kind="BICYCLE"), *monitors])
    traffic_hours = [
        (1, at_hour(0), 10, 1.0),
        (1, at_hour(1), 30, 1.0),
        (1, at_hour(2), 99, 0.5),
        (2, at_hour(0), 99, 1.0),
    ]
    landing.add(
        "traffic_hours",
        [(line_no, *record) for line_no, record in enumerate(traffic_hours)],
    )
    land_air_hours(landing, "NO2", [(0, 4.0), (0, 6.0), (1, 2.0)])
    land_air_hours(landing, "NO2", [(-1, 1.0)], station_id=51)
    assert rows(linked.municipal_environment_panel(spark, landing.dir)) == [
        (2023, 1103, 0, None, 1, 1, None, None),
        (2024, 3205, 1, 20, 1, 4, 9, 2),
    ]


def test_triage_and_loader_agree_on_json_edge_cases(spark, landing):
    duplicate_key_body = '[{"component": "a", "component": "NO2", "values": [{"value": "x"}, {"value": 2}]}]'
    bodies = [duplicate_key_body, '[],"x":1', '[{"values": [{"value": NaN}]}]']
    landing.add(
        "air_payloads",
        [air_payload(i, body, station=i) for i, body in enumerate(bodies)],
    )
    triaged = rows(
        classify_air(read_payloads(spark, landing.dir, "air")),
        "payload_id",
        "status",
        "records",
    )
    assert triaged == [(0, "ok", 2), (1, "malformed", 0), (2, "malformed", 0)]
    assert rows(air.air_payload_readings(spark, landing.dir), "component", "value") == [
        ("NO2", None),
        ("NO2", 2),
    ]


def test_nearest_counter_uses_only_vehicle_counters_and_breaks_ties_by_lowest_id(
    spark, landing
):
    # A hundredth of a degree of latitude is 1.112 km.
    counters = [
        station_row(1, kind="BICYCLE"),
        station_row(3, lat=60.01),
        station_row(2, lat=60.01),
        station_row(4, lat=60.044),
    ]
    counters += [station_row(5, lat=60.046), station_row(6, lat=None)]
    monitors = [
        station_row(10, "air"),
        station_row(11, "air", lat=61.0),
        station_row(12, "air", lon=370.0),
    ]
    landing.add("stations", counters + monitors)
    assert rows(linked.air_nearest_counter(spark, landing.dir)) == [
        (10, 2, pytest.approx(1.112, abs=1e-3), 3),
        (11, None, None, 0),
        (12, None, None, 0),
    ]
