"""Tests for the electricity analyses, using synthetic input with hand-calculated expected results."""

import json
from datetime import date
from math import sqrt

import pytest

from skerry.plans import power
from skerry.sources.market import (
    ACTUAL_LOAD,
    CAPACITY,
    DAY_AHEAD_LOAD,
    FORECAST,
    GENERATION,
)
from tests.builders import (
    code_document,
    market_document_xml,
    period,
    point_xml,
    power_payload,
    series,
)
from tests.support import at, read_csv_rows, read_report, rows

START = "2024-01-01T00:00Z"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def at_hour(hour):
    return at("2024-01-01", hour)


@pytest.fixture(autouse=True)
def code_tables(landing):
    types = [("B12", "Hydro Water", "Hydro"), ("B19", "Wind Onshore", "Wind")]
    tables = [
        (
            "production_types",
            json.dumps(
                [dict(zip(("code", "description", "short_name"), row)) for row in types]
            ),
        ),
        code_document(
            "document_types",
            A65="SysLoad",
            A75="ActGenType",
            A68="GenType",
            A71="GenForecast",
        ),
        code_document("process_types", A01="DA", A16="Real", A33="YA"),
    ]
    landing.add("lookup_docs", tables)


@pytest.fixture
def loads(landing):
    """Land half-hourly loads with hourly means of 100, 200, null and 50, and forecasts of 130, 160, 70 and null."""
    actual = market_document_xml(
        series(None, period(START, "PT30M", 90, 110, 0, 200, 0, 0, 50, 50))
    )
    forecast = market_document_xml(
        series(None, period(START, "PT60M", 130, 160, 70, 0))
    )
    landing.add(
        "power_payloads",
        [
            power_payload(1, ACTUAL_LOAD, actual),
            power_payload(2, DAY_AHEAD_LOAD, forecast),
        ],
    )


@pytest.mark.parametrize(
    ("job", "product"),
    [("installed_capacity", CAPACITY), ("generation_forecast", FORECAST)],
)
def test_yearly_values_preserve_start_time_and_duplicate_series(
    spark, landing, job, product
):
    yearly_period = period("2023-12-31T23:00Z", "P1Y", 500)
    bodies = [
        market_document_xml(series("B19", yearly_period)),
        market_document_xml(
            *(series(psrtype, yearly_period) for psrtype in ("B12", "B12", "B99"))
        ),
        "<cut",
    ]
    landing.add(
        "power_payloads",
        [
            power_payload(payload_id, product, body)
            for payload_id, body in enumerate(bodies)
        ],
    )
    landing.add("power_payloads", [power_payload(9, GENERATION, bodies[0])])
    expected = [
        ("Z1", prodtype, at_hour(-1), 500) for prodtype in (None, "Hydro", "Hydro")
    ]
    assert rows(getattr(power, job)(spark, landing.dir)) == expected


def test_mixed_resolutions_are_resampled_hourly_and_ramps_span_months(spark, landing):
    month_end = "2024-01-31T23:00Z"
    hydro_series = series(
        "B12",
        period(month_end, "PT15M", 10, 20, 30),
        period(month_end, "PT60M", 16, 50),
    )
    other_series = series(
        "B19", period(month_end, "PT60M", 66, point_xml(3, 0))
    ) + series("B99", period(month_end, "PT60M", 1))
    landing.add(
        "power_payloads",
        [power_payload(1, GENERATION, market_document_xml(hydro_series, other_series))],
    )
    assert rows(
        power.generation_hourly(spark, landing.dir),
        "prodtype",
        "hour",
        "instants",
        "mw",
    ) == [
        ("Hydro", at_hour(743), 3, 22),
        ("Hydro", at_hour(744), 1, 50),
        ("Wind", at_hour(743), 1, 66),
        ("Wind", at_hour(745), 1, 0),
    ]
    assert rows(power.generation_mix_monthly(spark, landing.dir)) == [
        ("Z1", "Hydro", JANUARY, 1, 22, 0.25, None),
        ("Z1", "Hydro", FEBRUARY, 1, 50, 1, 28),
        ("Z1", "Wind", JANUARY, 1, 66, 0.75, None),
        ("Z1", "Wind", FEBRUARY, 1, 0, 0, None),
    ]


def test_load_duration_curve_rounds_ranks_up(spark, landing, loads):
    curve = [200] * 34 + [100] * 33 + [50] * 34
    assert rows(power.load_duration_curve(spark, landing.dir)) == [
        ("Z1", 2024, n, 3, mw) for n, mw in enumerate(curve)
    ]


def test_forecast_errors_require_both_forecast_and_actual(spark, landing, loads):
    assert rows(power.load_forecast_errors(spark, landing.dir)) == [
        ("Z1", JANUARY, 2, -5, 35, sqrt(1250), 0.25)
    ]


def test_zone_balance_keeps_hours_with_only_generation_or_load(spark, landing, loads):
    body = market_document_xml(
        series("B12", period(START, "PT60M", 120, point_xml(3, 5))),
        series("B19", period(START, "PT60M", 30)),
    )
    landing.add("power_payloads", [power_payload(3, GENERATION, body)])
    assert rows(power.zone_balance_hourly(spark, landing.dir)) == [
        ("Z1", at_hour(0), 2, 150, 100, 1.5),
        ("Z1", at_hour(1), 0, None, 200, None),
        ("Z1", at_hour(2), 1, 5, None, None),
        ("Z1", at_hour(3), 0, None, 50, None),
    ]


def test_unit_request_plan_uses_latest_frame_and_includes_countries_without_data(
    spark, landing
):
    valid_content = ([["Hydro"]], [(at_hour(0), ["1"])])
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    landing.add(
        "unit_frames",
        [
            (1, "X", days[0], *valid_content),
            (2, "X", days[1], *valid_content),
            (3, "X", days[1], [], []),
        ],
    )
    plan_df = power.unit_request_plan(
        spark, landing.dir, countries=["X", "Y"], last_day=days[1]
    )
    assert rows(plan_df, "country", "period_start", "attempts", "state") == [
        ("X", "202401010000", 1, "accepted"),
        ("X", "202401020000", 2, "rejected"),
        ("Y", "202401010000", 0, "missing"),
        ("Y", "202401020000", 0, "missing"),
    ]


def test_full_load_ingests_only_planned_responses(spark, landing, loads, out):
    landing.add(
        "registry_pages",
        [
            (
                1,
                "area",
                json.dumps([{"code": z, "description": f"BZN|Z{z}"} for z in "12"]),
            )
        ],
    )
    body = market_document_xml(series("B12", period(START, "PT60M", 4, 8)))
    requests = [
        (3, GENERATION, body),
        (4, GENERATION, body, 200, "Z2"),
        (5, CAPACITY, market_document_xml()),
    ]
    landing.add("power_payloads", [power_payload(*request) for request in requests])
    assert rows(
        power.power_full_load(spark, landing.dir, out, zones=["Z1"], first_year=2023)
    ) == [
        ("Z1", "A65", "A01", 2, 1, 4, at_hour(0), at_hour(3), 90),
        ("Z1", "A65", "A16", 2, 1, 8, at_hour(0), at_hour(3.5), 62.5),
        ("Z1", "A68", "A33", 2, 1, 0, None, None, None),
        ("Z1", "A71", "A33", 2, 0, 0, None, None, None),
        ("Z1", "A75", "A16", 2, 1, 2, at_hour(0), at_hour(1), 6),
    ]
    assert len(read_csv_rows(f"{out}/generation_by_type.csv")) == 2
    assert read_report(out, "power_full_load_unplanned_responses", "payload_id") == [
        ("4",)
    ]
    assert len(read_report(out, "power_full_load_years_without_points", "year")) == 7
    with pytest.raises(ValueError, match="Unknown bidding zone: Z9"):
        power.power_full_load(spark, landing.dir, out, zones=["Z1", "Z9"])


def test_reverted_value_creates_new_version(spark, landing):
    def make_response(payload_id, *quantities):
        body = market_document_xml(
            series(
                None,
                period(
                    START, "PT60M", *(point_xml(1, quantity) for quantity in quantities)
                ),
            )
        )
        return (
            *power_payload(payload_id, ACTUAL_LOAD, body)[:6],
            at_hour(payload_id),
            200,
            body,
        )

    response_specs = [(5, 7), (1, 7), (2, 3, 7), (2, 3, 7), (3,), (4, 8)]
    landing.add("power_payloads", [make_response(*spec) for spec in response_specs])
    history_df = power.power_revision_history(spark, landing.dir)
    assert rows(
        history_df,
        "version",
        "psrtype",
        "quantity",
        "payload_id",
        "valid_from",
        "valid_to",
        "responses",
    ) == [
        (1, "Unknown", 7, 1, at_hour(1), at_hour(4), 2),
        (2, "Unknown", 8, 4, at_hour(4), at_hour(5), 1),
        (3, "Unknown", 7, 5, at_hour(5), None, 1),
    ]


def test_unit_generation_is_reconciled_against_all_zones_in_country(spark, landing):
    labels = [
        ["Hydro Water", "G1"],
        ["Hydro Water", "G1"],
        ["Hydro Water", "G1", "Actual Consumption"],
        ["Peat", "G2"],
    ]
    hours = [
        (at_hour(0), ["10", "30", "99", "1"]),
        (at_hour(5), ["7", None, None, None]),
    ]
    landing.add("unit_frames", [(1, "Z", JANUARY, labels, hours)])
    body = market_document_xml(series("B12", period(START, "PT60M", 20, 5)))
    landing.add(
        "power_payloads",
        [
            power_payload(number, GENERATION, body, area=f"Z{number}")
            for number in (1, 2)
        ],
    )
    assert rows(power.unit_zone_reconciliation(spark, landing.dir)) == [
        ("Z", "Hydro", JANUARY, 1, 1, 1, 30, 40, 0.75),
        ("Z", "Unknown", JANUARY, 0, 1, 0, None, None, None),
    ]
