"""Tests for sketches and models on small synthetic tables with known results.

The inputs include nulls, duplicates and invalid values.
"""

import math

import pytest

from skerry.plans import air, linked, traffic
from tests.builders import station_row
from tests.support import at, rows

NOVEMBER_START_UTC = "2023-10-31T23:00"


def make_hours_with_peak(station_id, peak_hour, days=21, scale=1):
    """Build complete hourly traffic records starting 1 November local time, with one peak hour per day."""
    return [
        (
            station_id,
            at(NOVEMBER_START_UTC, n),
            scale * (100 if n % 24 == peak_hour else 10),
            1.0,
        )
        for n in range(24 * days)
    ]


def land_traffic_hours(landing, records):
    landing.add(
        "traffic_hours", [(line_no, *record) for line_no, record in enumerate(records)]
    )


def test_percentiles_include_duplicates_and_skip_invalid_readings(spark, landing):
    values = [*map(float, range(1, 51))] * 2 + [None, -9900.0, math.nan, math.inf]
    readings = [
        (1, 1999, "NO2", at("2023-12-31T23:00"), value, None) for value in values
    ]
    landing.add(
        "air_hours",
        [
            *readings,
            (1, 2023, None, at(NOVEMBER_START_UTC), 5.0, True),
            (1, 2023, "NO2", None, 5.0, True),
        ],
    )
    assert rows(air.air_percentiles_approx(spark, landing.dir)) == [
        ("NO2", 2023, 100, 25, 45, 49, 50)
    ]


def test_station_is_counted_once_per_period(spark, landing):
    times = [
        at("2023-11-01"),
        at("2023-11-01"),
        at("2023-12-31T23:00"),
        at("2024-01-01"),
        None,
    ]
    land_traffic_hours(
        landing,
        [
            *((1, time, None, None) for time in times),
            (2, times[0], 0, 1.0),
            (3, None, 5, 1.0),
        ],
    )
    assert rows(traffic.traffic_distinct_hours_approx(spark, landing.dir)) == [
        ("2023", 4, 2, 3),
        ("2023-11", 3, 2, 2),
        ("2023-12", 1, 1, 1),
        ("2024", 1, 1, 1),
        ("2024-01", 1, 1, 1),
        ("all", 5, 2, 4),
    ]


def test_stations_cluster_by_profile_shape_regardless_of_volume(spark, landing):
    with_profile = [
        record
        for station_id in range(8)
        for record in make_hours_with_peak(
            station_id, 5 * (station_id % 4), scale=station_id + 1
        )
    ]
    without_profile = (
        make_hours_with_peak(20, 8, days=3)
        + make_hours_with_peak(21, 8, scale=0)
        + [(22, None, 5, 1.0)]
    )
    superseded = [(0, at(NOVEMBER_START_UTC, 7), 10**6, 1.0)]
    land_traffic_hours(
        landing,
        [
            *superseded,
            *with_profile,
            *without_profile,
            (1, at(NOVEMBER_START_UTC, 7), 10**6, 0.5),
        ],
    )
    ids, clusters, distances = zip(
        *rows(traffic.traffic_profile_clusters(spark, landing.dir))
    )
    assert ids == tuple(range(8))
    assert clusters[:4] == clusters[4:] and set(clusters) == {0, 1, 2, 3}
    assert distances == pytest.approx([0] * 8, abs=1e-12)


def test_periodic_pattern_is_imputed_exactly(spark, landing):
    revised = [
        (1, at(NOVEMBER_START_UTC, 8), 3, 0.25),
        (1, at(NOVEMBER_START_UTC, 9), None, 1.0),
        (1, at(NOVEMBER_START_UTC, 10), 7, None),
    ]
    land_traffic_hours(
        landing,
        [
            *make_hours_with_peak(1, 8),
            *revised,
            (1, None, 10**6, 1.0),
            *make_hours_with_peak(2, 8, days=6),
            (2, *revised[0][1:]),
        ],
    )
    imputed_df = traffic.traffic_volume_imputation(spark, landing.dir)
    assert rows(imputed_df.groupBy("id", "role", "volume", "predicted").count()) == [
        (1, "gap", None, 10, 2),
        (1, "gap", None, 100, 1),
        (1, "test", 10, 10, 46),
        (1, "test", 100, 100, 2),
    ]


def test_periodic_no2_pattern_is_predicted_with_or_without_traffic_counter(
    spark, landing
):
    def make_readings(station_id, hours):
        return [
            (station_id, 2024, "NO2", at("2024-01-01", n), 40.0 * (n % 24 == 7), True)
            for n in hours
        ]

    invalid_readings = [
        (1, 2024, "NO2", at("2024-03-01"), value, True)
        for value in (None, -9900.0, math.nan, math.inf)
    ]
    # Both isolated peaks are at 08:00 local time, one in standard time and one in daylight saving time.
    isolated_peaks = [
        (2, 2024, "NO2", at(time), 40.0, True)
        for time in ("2024-02-20T07:00", "2024-04-10T06:00")
    ]
    valid_readings = (
        make_readings(1, range(-168, 24)) * 2
        + make_readings(2, range(-168, 0))
        + isolated_peaks
    )
    landing.add(
        "air_hours",
        [
            *valid_readings,
            *invalid_readings,
            *make_readings(3, range(-167, 24)),
            (1, 2024, "NO2", None, 9.0, True),
        ],
    )
    landing.add("stations", [station_row(1, "air"), station_row(9)])
    land_traffic_hours(landing, make_hours_with_peak(9, 8, days=70))
    predictions = rows(linked.no2_hourly_prediction(spark, landing.dir))
    assert [station_id for station_id, *_ in predictions] == [1] * 24 + [2] * 2
    for *_, observed, baseline, predicted in predictions:
        assert (baseline, predicted) == pytest.approx((40 / 24, observed), abs=1e-6)
