"""Tests for air-quality jobs against hand-computed results. All input, valid or malformed, is synthetic."""

import gzip
import json
import math
import os
from datetime import date

import pytest

from skerry.plans import air
from tests.builders import air_body, air_payload, air_reading, station_row
from tests.support import at, read_csv_rows, read_report, rows, stopped_at_commit

MIDNIGHT_UTC = "2024-01-01T01:00:00+01:00"


def at_hour(hour):
    return at("2024-01-01", hour)


def stored(component, values, station_id=1):
    """Build air_hours rows from (hour, value) pairs."""
    return [
        (station_id, 2024, component, at_hour(hour), value, True)
        for hour, value in values
    ]


def test_block_falls_back_to_end_time_only_if_no_reading_has_start_time(spark, landing):
    blocks = [
        {
            "component": "NO2",
            "values": [
                air_reading(MIDNIGHT_UTC, 1),
                air_reading(None, 2),
                air_reading("junk", -3.5),
            ],
        },
        {"values": [{"toTime": MIDNIGHT_UTC, "value": 4, "extra": {}}, None]},
        {"component": "O3"},
        None,
    ]
    landing.add(
        "air_payloads",
        [air_payload(1, json.dumps(blocks)), air_payload(2, json.dumps(blocks[0]))],
    )
    assert rows(
        air.air_payload_readings(spark, landing.dir), "value", "component", "time"
    ) == [
        (None, None, None),
        (-3.5, "NO2", None),
        (1, "NO2", at_hour(0)),
        (2, "NO2", None),
        (4, None, at_hour(0)),
    ]


def test_failures_include_only_station_years_with_a_response_but_no_readings(
    spark, landing, out
):
    landing.add("air_hours", stored("NO2", [(0, 1.0)], station_id=4))
    non_failures = [(1, "[]", 1), (2, air_body(None), 1), (3, "[", 3), (4, "[]", 4)]
    landing.add(
        "air_payloads",
        [
            air_payload(payload_id, body, station=station_id)
            for payload_id, body, station_id in non_failures
        ],
    )
    assert rows(air.air_failures(spark, landing.dir, out)) == []
    assert not os.path.exists(out)

    landing.add(
        "air_payloads",
        [
            air_payload(5, '[{"values": null}, {}]', station=5),
            air_payload(6, "x", station=5),
        ],
    )
    assert rows(air.air_failures(spark, landing.dir, out)) == [(5, 2024)]
    assert read_csv_rows(f"{out}/air_failures.csv") == [
        {"station_id": "5", "year": "2024"}
    ]


def test_pending_years_use_utc_and_undated_stations_are_reported(spark, landing, out):
    last_times = {1: "2025-06-01T00:00Z", 2: None, 3: "2020-01-01T00:00Z"}
    local_new_year = "2024-01-01 00:00:00+01:00"
    landing.add(
        "stations",
        [
            station_row(n, "air", firsttime=local_new_year, lasttime=last_time)
            for n, last_time in last_times.items()
        ],
    )
    landing.add("air_hours", stored(None, [(0, None)]))
    assert rows(
        air.air_pending_years(spark, landing.dir, out), "id", "from_date", "to_date"
    ) == [
        (1, date(2023, 1, 1), date(2023, 12, 31)),
        (1, date(2025, 1, 1), date(2025, 12, 31)),
    ]
    assert read_report(out, "air_stations_undated", "id") == [("2",), ("3",)]


def test_measurements_skip_completed_years_and_retry_partial_writes(
    spark, landing, out
):
    landing.add("air_hours", stored("NO2", [(0, 1.0)] * 2))
    bodies = {
        1: air_body(air_reading(MIDNIGHT_UTC, 9)),
        2: air_body(air_reading(MIDNIGHT_UTC, 2)),
        3: "[]",
    }
    landing.add(
        "air_payloads",
        [
            air_payload(station_id, body, station=station_id)
            for station_id, body in bodies.items()
        ],
    )
    with stopped_at_commit():
        air.air_measurements(spark, landing.dir, out)
    assert rows(air.air_measurements(spark, landing.dir, out), "id", "value") == [
        (1, 1),
        (1, 1),
        (2, 2),
    ]
    assert read_report(out, "air_checkpoints_written", "id", "year", "rows") == [
        ("2", "2024", "1")
    ]
    assert read_csv_rows(f"{out}/air_failures.csv") == [
        {"station_id": "3", "year": "2024"}
    ]

    landing.add(
        "air_payloads",
        [
            air_payload(
                10 + station_id,
                air_body(air_reading(MIDNIGHT_UTC, 7)),
                station=station_id,
            )
            for station_id in (2, 3)
        ],
    )
    assert rows(air.air_measurements(spark, landing.dir, out), "id", "value") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 7),
    ]
    assert len(read_csv_rows(f"{out}/air_measurements.csv")) == 4
    assert read_csv_rows(f"{out}/air_failures.csv") == []


def test_refresh_overwrites_only_affected_station_years_and_recovers_from_interruption(
    spark, landing, out
):
    landing.add(
        "air_hours",
        stored("NO2", [(0, 1.0), (1, math.inf)])
        + stored("NO2", [(0, 5.0), (1, math.nan)], station_id=2),
    )
    new_body = air_body(air_reading(MIDNIGHT_UTC, 9, checked=False))
    landing.add(
        "air_payloads",
        [
            air_payload(1, new_body),
            air_payload(2, "[]", station=2),
            air_payload(3, new_body, year=2020),
        ],
    )
    with stopped_at_commit(2):
        air.air_year_refresh(spark, landing.dir, out)
    expected = [
        (1, 2020, "added", 0, 1, 0, 9),
        (1, 2024, "replaced", 2, 1, 0, 9),
        (2, 2024, "kept", 2, 2, 2, 5),
    ]
    assert rows(air.air_year_refresh(spark, landing.dir, out)) == expected
    assert rows(air.air_year_refresh(spark, landing.dir, out)) == expected

    landing.add(
        "air_hours",
        [
            row
            for station_id in (1, 2, 3)
            for row in stored("NO2", [(2, 6.0)], station_id=station_id)
        ],
    )
    expected_after_append = [
        (1, 2024, "replaced", 3, 1, 0, 9),
        (2, 2024, "kept", 3, 3, 3, 6),
        (3, 2024, "kept", 1, 1, 1, 6),
    ]
    assert rows(air.air_year_refresh(spark, landing.dir, out)) == [
        expected[0],
        *expected_after_append,
    ]


def test_checkpoint_compaction_matches_columns_by_name(spark, tmp_path, out, caplog):
    checkpoint_dir = tmp_path / "raw"
    assert rows(air.compact_checkpoints(spark, str(checkpoint_dir), out)) == []
    assert "No checkpoints" in caplog.text and not os.path.exists(out)

    checkpoint_dir.mkdir()
    files = {
        "a": ",value,qualitycontrolled,component,id,time\n0,1.5,True, NO2 ,7,2024-01-01 00:00:00+00:00\n",
        "b": 'time,id,component,value\r\n,8,"id, ""x""",\r\n',
    }
    for name, text in files.items():
        (checkpoint_dir / f"{name}.csv.gz").write_bytes(gzip.compress(text.encode()))
    expected = [(None, None, 'id, "x"', 8, None), (1.5, True, " NO2 ", 7, at_hour(0))]
    assert rows(air.compact_checkpoints(spark, str(checkpoint_dir), out)) == expected


def test_field_drift_includes_empty_readings_in_denominator(spark, landing):
    landing.add(
        "air_payloads",
        [
            air_payload(
                1,
                air_body(
                    {"value": None, "Value": [1]}, {"value": "null"}, {}, {}, None, 5
                ),
            )
        ],
    )
    assert rows(air.air_field_drift(spark, landing.dir)) == [
        (2024, "Value", 1, 1, 1, 0.25, False),
        (2024, "value", 2, 1, 1, 0.5, True),
    ]


def test_invalid_values_are_ignored_and_earliest_peak_is_selected(spark, landing):
    values = [
        (0, math.nan),
        (0, 2.0),
        (1, math.inf),
        (2, -9900.0),
        (3, 1.0),
        (3, 5.0),
        (4, 5.0),
        (5, None),
    ]
    landing.add("air_hours", stored("NO2", values))
    assert rows(air.air_daily_means(spark, landing.dir)) == [
        (1, "NO2", date(2024, 1, 1), 3, 4, 2, 5, at_hour(3), False)
    ]
    assert rows(air.air_data_capture(spark, landing.dir)) == [
        (1, 2024, "NO2", 8, 0, 4, 2, 3, 3, 6, 0.5)
    ]


def test_exceedances_exclude_values_at_limit_and_invalid_days(spark, landing):
    pm10_values = [(hour, 0.1) for hour in range(18)] + [
        (24 + hour, 9.0) for hour in range(17)
    ]
    landing.add(
        "air_hours",
        stored("PM10", pm10_values)
        + stored("CO", [(0, 3.0), (1, 3.5)])
        + stored("NO2", [(0, 999.0)]),
    )
    result_df = air.air_limit_exceedances(
        spark, landing.dir, hourly_limits={"CO": 3}, daily_limits={"PM10": 0.1}
    )
    assert rows(result_df) == [
        (1, "CO", 2024, 2, 1, at_hour(1), 3.5),
        (1, "PM10", 2024, 1, 0, None, 0.1),
    ]
    with pytest.raises(ValueError, match="PM10"):
        air.air_limit_exceedances(spark, landing.dir, hourly_limits={"PM10": 1})


def test_ozone_windows_span_year_boundary(spark, landing):
    landing.add(
        "air_hours", stored("O3", [(-offset, float(offset)) for offset in range(1, 7)])
    )
    assert rows(air.air_ozone_eight_hour_max(spark, landing.dir)) == [
        (1, date(2023, 12, 31), 1, 3.5),
        (1, date(2024, 1, 1), 2, 3.5),
    ]


def test_compaction_quarantines_malformed_lines_and_reports_unreadable_files(
    spark, download, out
):
    merged_line = "7,2024-01-01T01:00Z8,2024-01-01T02:00Z"
    truncated_line = "9,2024-01-01T0"
    download("a.csv.gz", f"id,time\n6,{MIDNIGHT_UTC}\n{merged_line}\n{truncated_line}")
    assert rows(
        air.compact_checkpoints(spark, download("b.csv", ""), out), "id", "time"
    ) == [(6, at_hour(0))]
    quarantined = rows(spark.read.parquet(f"{out}/quarantine/air_checkpoints.parquet"))
    assert quarantined == [
        ("a.csv.gz", merged_line, "overlong"),
        ("a.csv.gz", truncated_line, "value"),
    ]
    assert read_report(out, "unreadable_air_checkpoints", "file", "fault") == [
        ("b.csv", "empty")
    ]
