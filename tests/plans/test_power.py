"""Tests for the electricity jobs, using synthetic valid and malformed input with hand-calculated expected results."""

import json
import os
from datetime import date

import pytest

from skerry.plans import power
from skerry.plans.linked.triage import classify_power
from skerry.sources.market import ACTUAL_LOAD, CAPACITY, DAY_AHEAD_LOAD, GENERATION
from skerry.sources.tables import read_payloads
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
ROSTER_PRODUCT = ("A73", "A16")
ACKNOWLEDGEMENT_XML = (
    "<Acknowledgement_MarketDocument><Reason/></Acknowledgement_MarketDocument>"
)


def at_hour(hour):
    return at("2024-01-01", hour)


def hydro_document(*periods):
    return market_document_xml(series("B12", *periods))


@pytest.fixture(autouse=True)
def code_tables(landing):
    tables = [
        code_document("production_types", B12="Hydro", B19="Wind"),
        code_document("document_types", A65="SysLoad"),
        code_document("process_types", A01="DA"),
    ]
    landing.add("lookup_docs", tables)


def test_area_descriptions_are_split_into_columns(spark, landing, out):
    descriptions = [
        "BZN|X1, CTA|X, Xland (X)",
        "BZN|A, BZN|B|C, XYZ|no, bzn|no",
        "One,Two,  Three",
        "",
        None,
    ]
    page = json.dumps(
        [
            {"code": str(index), "description": text}
            for index, text in enumerate(descriptions)
        ]
    )
    landing.add(
        "registry_pages", [(1, "area", page), (2, "area", page[:-1]), (3, "air", page)]
    )
    assert rows(
        power.area_codes(spark, landing.dir, out), "code", "countryarea", "bzn", "cta"
    ) == [
        ("0", "Xland (X)", "X1", "X"),
        ("1", None, "B|C", None),
        ("2", " Three", None, None),
        ("3", None, None, None),
        ("4", None, None, None),
    ]
    assert len(read_csv_rows(f"{out}/area_codes.csv")[0]) == 13


def test_request_plan_counts_landed_responses_and_rejects_unknown_names(spark, landing):
    landing.add(
        "registry_pages",
        [
            (
                1,
                "area",
                json.dumps([{"code": code, "description": "BZN|Z1"} for code in "bB"]),
            )
        ],
    )
    landing.add(
        "power_payloads",
        [
            power_payload(n, DAY_AHEAD_LOAD, "", status)
            for n, status in [(1, 200), (1, 200), (2, 500)]
        ],
    )
    plan_df = power.power_request_plan(
        spark, landing.dir, first_year=2023, products=[("SysLoad", "DA")]
    )
    assert rows(plan_df) == [
        ("Z1", "B", "A65", "A01", 2023, "202301010000", "202401010000", 0),
        ("Z1", "B", "A65", "A01", 2024, "202401010000", "202501010000", 1),
    ]
    with pytest.raises(ValueError, match="Unknown short name in process_types: da"):
        power.power_request_plan(spark, landing.dir, products=[("SysLoad", "da")])


@pytest.mark.parametrize(
    "text", ["\x7f9 999;", "&#127;9 999;", f"<![CDATA[{point_xml(9, 999)}]]>"]
)
def test_period_text_is_not_parsed_as_point(spark, landing, text):
    landing.add(
        "power_payloads",
        [power_payload(1, GENERATION, hydro_document(period(START, "PT60M", 5, text)))],
    )
    assert rows(power.generation_hourly(spark, landing.dir), "hour", "mw") == [
        (at_hour(0), 5)
    ]
    assert rows(
        classify_power(read_payloads(spark, landing.dir, "power")), "status", "records"
    ) == [("ok", 1)]


def test_point_timestamps_are_derived_from_parent_period(spark, landing):
    invalid_points = [
        point_xml(2, None),
        point_xml(0, 1),
        point_xml("x", 1),
        point_xml(None, 1),
        point_xml(4, "n/a"),
        point_xml(5, "Infinity"),
    ]
    periods = [
        period(None, "PT60M", 99),
        period(START, "PT15M", 10, *invalid_points, point_xml(3, 30)),
        period("2024-01-01T05:00Z", "P1Y", 7, 8),
    ]
    landing.add(
        "power_payloads", [power_payload(1, GENERATION, hydro_document(*periods))]
    )
    correct_times = rows(
        power.generation_by_type(spark, landing.dir), "quantity", "timestamp"
    )
    legacy_times = rows(
        power.generation_legacy_times(spark, landing.dir), "quantity", "timestamp"
    )
    assert correct_times == [
        (7, at_hour(5)),
        (8, at_hour(6)),
        (10, at_hour(0)),
        (30, at_hour(0.5)),
    ]
    assert legacy_times == [
        (7, at_hour(0)),
        (8, at_hour(1)),
        (10, at_hour(0)),
        (30, at_hour(2)),
    ]
    assert rows(power.generation_timing_audit(spark, landing.dir)) == [
        ("Z1", date(2024, 1, 1), 4, 3, 300, at_hour(2))
    ]


def test_points_are_parsed_regardless_of_xml_formatting(spark, landing):
    xml_variants = [
        "<Point>\n <position>1</position>\n <quantity>1.50</quantity>\n</Point>",
        "<Point><quantity>2e0</quantity><position> 02 </position></Point>",
        '<Point id="3"><position>3</position><quantity unit="MW">-3</quantity><Reason/></Point>',
        "<Point><position>4</position><!-- checked --><quantity><![CDATA[0.1]]></quantity></Point>",
        f"stray text 8 8; <!-- {point_xml(9, 9)} --> <Other>{point_xml(7, 7)}</Other>",
        point_xml(5, 5),
    ]
    landing.add(
        "power_payloads",
        [
            power_payload(
                1,
                GENERATION,
                hydro_document(period(START, "PT1H", *xml_variants), point_xml(6, 6)),
            )
        ],
    )
    parsed_rows = rows(
        power.generation_by_type(spark, landing.dir), "timestamp", "quantity"
    )
    assert parsed_rows == [
        (at_hour(hour), quantity) for hour, quantity in enumerate([1.5, 2, -3, 0.1, 5])
    ]


def test_latest_valid_response_is_used_and_failures_are_reported(spark, landing, out):
    original, revised = (
        hydro_document(period(START, "PT1H", quantity)) for quantity in (1, 2)
    )
    prefixed = market_document_xml(
        series("B77", period(START, "PT1H", 3))
    ).splitlines()[1]
    prefixed = (
        prefixed.replace("<", "<g:").replace("<g:/", "</g:").replace("xmlns", "xmlns:g")
    )
    attempts = [
        (1, original, 200),
        (2, revised, 200),
        (2, revised, 200),
        (3, original[:-3], 200),
        (4, original, 503),
        (5, None, None),
    ]
    landing.add(
        "power_payloads",
        [
            power_payload(payload_id, GENERATION, body, status)
            for payload_id, body, status in attempts
        ],
    )
    other_zone_attempts = [
        (6, original, "Z2"),
        (7, ACKNOWLEDGEMENT_XML, "Z2"),
        (8, prefixed, "Z3"),
    ]
    landing.add(
        "power_payloads",
        [
            power_payload(payload_id, GENERATION, body, area=area)
            for payload_id, body, area in other_zone_attempts
        ],
    )
    assert rows(power.generation_by_type(spark, landing.dir, out)) == [
        ("Z1", "Hydro", at_hour(0), 2),
        ("Z3", None, at_hour(0), 3),
    ]
    failures = read_report(
        out, "generation_by_type_failed_responses", "payload_id", "status"
    )
    assert failures == [("3", "malformed"), ("4", "http_error"), ("5", "http_error")]
    assert len(read_csv_rows(f"{out}/generation_by_type.csv")) == 2


def test_capacity_takes_effect_from_first_full_hour(spark, landing):
    capacities = [
        ("2024-01-01T00:30Z", 400),
        ("2024-01-01T00:45Z", 100),
        ("2024-01-01T00:45Z", 50),
        ("2024-01-01T03:00Z", 0),
    ]
    generation = hydro_document(period(START, "PT60M", 10, 20, 30, 40))
    capacity = hydro_document(
        *[period(start, "P1Y", quantity) for start, quantity in capacities]
    )
    landing.add(
        "power_payloads",
        [
            power_payload(1, GENERATION, generation),
            power_payload(2, CAPACITY, capacity),
        ],
    )
    assert rows(power.capacity_factors(spark, landing.dir)) == [
        ("Z1", "Hydro", date(2024, 1, 1), 4, 2, 0.25)
    ]


def test_load_is_aligned_without_resampling(spark, landing, out):
    payloads = [
        power_payload(
            1, DAY_AHEAD_LOAD, hydro_document(period(START, "PT60M", 100, 110))
        ),
        power_payload(
            2,
            ACTUAL_LOAD,
            hydro_document(period(START, "PT15M", 500)),
            day="2023-12-31",
        ),
        power_payload(3, ACTUAL_LOAD, hydro_document(period(START, "PT15M", 98, 0))),
        power_payload(4, ACTUAL_LOAD, ACKNOWLEDGEMENT_XML, area="Z2"),
        power_payload(5, ACTUAL_LOAD, None, 500, area="Z3"),
    ]
    landing.add("power_payloads", payloads)
    load_rows = rows(
        power.total_load(spark, landing.dir, out), "datetime", "day_ahead", "actual"
    )
    assert load_rows == [
        (at_hour(0), 100, 98),
        (at_hour(0.25), None, 0),
        (at_hour(1), 110, None),
    ]
    assert read_report(out, "total_load_requests_without_points", "area") == [
        ("Z2",),
        ("Z3",),
    ]
    assert read_report(out, "total_load_conflicts", "bzn", "actual") == [("Z1", "98.0")]


def test_forecasts_are_corrected_only_when_linear_fit_exists(spark, landing, out):
    loads_by_zone = {
        "Z1": [(10, 20, 30), (21, 41, 999)],
        "Z2": [(10, 10, 30), (11, 12, 13)],
    }
    payloads = [
        power_payload(
            2 * zone_index + product_index,
            product,
            hydro_document(period("2023-12-31T22:00Z", "PT1H", *loads[product_index])),
            area=zone,
        )
        for zone_index, (zone, loads) in enumerate(loads_by_zone.items())
        for product_index, product in enumerate([DAY_AHEAD_LOAD, ACTUAL_LOAD])
    ]
    landing.add("power_payloads", payloads)
    corrected_rows = rows(
        power.load_forecast_correction(spark, landing.dir, out),
        "bzn",
        "training_rows",
        "corrected",
    )
    assert corrected_rows == [("Z1", 2, 61), ("Z2", 2, 30)]
    assert rows(spark.read.parquet(f"{out}/load_correction_model.parquet")) == [
        ("Z1", 2, 1, 2),
        ("Z2", 2, 0, 1),
    ]


def test_roster_resources_are_parsed_at_any_nesting_depth(spark, landing):
    roster = market_document_xml("""
        <name>not a unit</name>
        <RegisteredResource><name>Plant</name><Unit><name>G1</name></Unit><productionType>B12</productionType>
        </RegisteredResource>
        <Group><g:RegisteredResource xmlns:g="u" note="a>b/"><g:name lang='no'> A &amp; B&#233; </g:name>
        </g:RegisteredResource></Group>
        <RegisteredResource/><name>after an empty resource</name>
        <RegisteredResource><other>x</other><name/><names>no</names></RegisteredResource>
        <RegisteredResource><name>hidden</name><name/><productionType>B19</productionType></RegisteredResource>
        <RegisteredResource>
          <productionType>Outer</productionType>
          <RegisteredResource><name><![CDATA[<name>]]></name></RegisteredResource>
          <RegisteredResource><name>Second</name><!-- <name>comment</name> --></RegisteredResource>
        </RegisteredResource>
        """)
    landing.add(
        "power_payloads",
        [
            power_payload(1, ROSTER_PRODUCT, roster),
            power_payload(2, ROSTER_PRODUCT, roster[:-30]),
        ],
    )
    assert rows(power.unit_rosters(spark, landing.dir), "type", "generation_unit") == [
        ("B12", "G1"),
        ("B19", "Unknown"),
        ("Outer", "Second"),
        ("Unknown", " A & Bé "),
        ("Unknown", "<name>"),
        ("Unknown", "Second"),
    ]


def frame_row(frame_id, day, labels, *cells):
    return (
        frame_id,
        "X",
        date.fromisoformat(day),
        labels,
        [(at(day, hour), row) for hour, row in enumerate(cells)],
    )


def test_frames_are_validated_and_unpivoted(spark, landing, out):
    labels = [
        [" Hydro", None, "G1 "],
        ["Wind Actual Aggregated", ""],
        ["Gas", "G2", "Actual Consumption"],
    ]
    frames = [
        frame_row(1, "2024-01-01", labels, ["12.5", "nan"], ["1", "2", "3", "surplus"]),
        frame_row(2, "2024-01-02", labels, ["1", "1", "1"]),
        frame_row(3, "2024-01-02", labels, ["1", None, "an UNBOUNDLOCALERROR"]),
        frame_row(4, "2024-01-03", None, ["1"]),
        frame_row(5, "2024-01-04", labels),
    ]
    landing.add("unit_frames", frames * 2)
    assert rows(
        power.unit_generation_long(spark, landing.dir, out),
        "type",
        "generation_unit",
        "generation_mw",
    ) == [
        ("Gas", "G2 | Actual Consumption", None),
        ("Gas", "G2 | Actual Consumption", 3),
        ("Hydro", "G1", 1),
        ("Hydro", "G1", 12.5),
        ("Wind", "Unknown", None),
        ("Wind", "Unknown", 2),
    ]
    assert read_report(out, "rejected_frames", "frame_id", "reason") == [
        ("3", "error_text"),
        ("4", "no_labels"),
        ("5", "no_hours"),
    ]


def test_missing_days_are_filled_from_preferred_roster_in_same_month(
    spark, landing, out
):
    def make_roster_payload(payload_id, day, name):
        body = market_document_xml(
            f"<RegisteredResource><name>{name}</name></RegisteredResource>"
        )
        return power_payload(payload_id, ROSTER_PRODUCT, body, area="X", day=day)

    rosters = [
        make_roster_payload(1, "2024-01-03", "First"),
        make_roster_payload(2, "2024-01-04", "Later"),
        make_roster_payload(3, "2024-05-01", "Off the grid"),
    ]
    landing.add("power_payloads", [*rosters, (4, "Elsewhere", *rosters[0][2:])])
    landing.add(
        "unit_frames",
        [
            frame_row(1, "2024-01-06", [["T", "G"], ["T", "G"]], ["1", "2"]),
            frame_row(2, "2024-02-10", None),
        ],
    )
    power.unit_generation_filled(spark, landing.dir, out, filler_hours=23)
    filled_df = power.unit_generation_filled(spark, landing.dir, out)
    assert rows(filled_df.groupBy("generation_unit").count()) == [
        (None, 24 * (2 + 29)),
        ("First", 24 * 3),
        ("G", 2 + 24 * 25),
    ]
    assert read_report(out, "unit_generation_rows", "month", "rows") == [
        ("2024-01", "722"),
        ("2024-02", "696"),
    ]

    export_dir = f"{out}/unit_generation_filled.csv"
    january_timestamps = [
        record["datetime"] for record in read_csv_rows(f"{export_dir}/month=2024-01")
    ]
    assert {name for name in os.listdir(export_dir) if name.startswith("month")} == {
        "month=2024-01",
        "month=2024-02",
    }
    assert len(january_timestamps) == 722 and january_timestamps == sorted(
        january_timestamps
    )


def test_data_gap_ends_standstill_without_restart(spark, landing):
    outputs = [["0"], ["-1"], ["n/a"], ["0"], ["5"], ["0"]]
    landing.add("unit_frames", [frame_row(1, "2024-01-01", [["T", "G"]], *outputs)])
    standstills = rows(
        power.unit_standstills(spark, landing.dir), "first_hour", "hours", "restarted"
    )
    assert standstills == [
        (at_hour(0), 2, False),
        (at_hour(3), 1, True),
        (at_hour(5), 1, False),
    ]
