"""Tests for shuffle behavior and incremental parsing of responses. All response bodies are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, concat, sha2

from skerry.operators import key_filters, manifest
from skerry.operators.execution import MAX_BROADCAST_ROWS
from skerry.operators.manifest import pending
from skerry.plans.air import loads as air_loads
from skerry.plans.traffic import traffic_hourly_totals
from skerry.sources import traffic
from skerry.sources.market import GENERATION, REQUEST_KEY, parse_market_responses
from skerry.sources.responses import (
    get_latest_usable_responses,
    merge_new_responses,
    settled_responses,
)
from skerry.sources.tables import read_payloads
from tests.builders import (
    air_body,
    air_payload,
    market_document_xml,
    node,
    period,
    power_payload,
    air_reading,
    series,
    traffic_body,
    traffic_payload,
)
from tests.support import (
    read_csv_rows,
    read_report,
    rows,
    collect_shuffle_metrics,
    stopped_at_commit,
)


def test_read_payloads_keeps_duplicates_and_does_not_shuffle(spark, landing):
    landing.add("traffic_payloads", [traffic_payload(1, "{}")] * 30)
    payloads_df = read_payloads(spark, landing.dir, "traffic")
    assert (
        payloads_df.count() == 30
        and "Exchange"
        not in payloads_df._jdf.queryExecution().executedPlan().toString()
    )


def test_pending_does_not_shuffle_bodies_when_completed_keys_exceed_broadcast_limit(
    spark, landing
):
    completed_df = spark.range(MAX_BROADCAST_ROWS + 1).select(
        (-col("id")).alias("payload_id")
    )
    landing.add(
        "traffic_payloads",
        [traffic_payload(payload_id, "{}") for payload_id in (-5, 0, 7)],
    )
    pending_df = pending(
        read_payloads(spark, landing.dir, "traffic"), completed_df, ["payload_id"]
    )
    assert rows(pending_df, "payload_id", "body") == [(7, "{}")]
    assert re.findall(
        r"\w*Exchange", pending_df._jdf.queryExecution().executedPlan().toString()
    ) == ["BroadcastExchange"]


def test_shuffle_bytes_scale_with_pending_fraction_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(manifest, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(key_filters, "MAX_LISTED_KEYS", 10)
    body = concat(*(sha2((col("id") * 8 + n).cast("string"), 512) for n in range(8)))
    payloads_df = spark.range(10_000).withColumn("body", body)
    shuffle_bytes = {}
    for percent in (2, 20, 100):
        pending_df = pending(
            payloads_df, spark.range(10_000).filter(col("id") % 100 >= percent), ["id"]
        )
        shuffle_bytes[percent] = sum(
            collect_shuffle_metrics(pending_df, "shuffleBytesWritten")
        )
        assert rows(pending_df, "id") == [
            (n,) for n in range(10_000) if n % 100 < percent
        ]
    assert all(
        shuffle_bytes[percent] < (percent + 3) / 100 * shuffle_bytes[100]
        for percent in (2, 20)
    )


@pytest.mark.parametrize("listed_keys", [100, 0])
def test_only_usable_responses_with_duplicate_request_keys_are_shuffled(
    spark, landing, out, monkeypatch, listed_keys
):
    def make_response(payload_id, zone, status=200):
        body = market_document_xml(
            series("B01", period("2024-01-01T00:00Z", "PT60M", payload_id))
        )
        return power_payload(payload_id, GENERATION, body, status, area=f"Z{zone}")

    monkeypatch.setattr(key_filters, "MAX_LISTED_KEYS", listed_keys)
    landing.add("power_payloads", [make_response(n, n) for n in range(200)])
    landing.add(
        "power_payloads",
        [make_response(200, 1), make_response(2, 2), make_response(203, 3, status=503)],
    )
    parsed_df = parse_market_responses(read_payloads(spark, landing.dir, "power"))
    with settled_responses(parsed_df, REQUEST_KEY, out, "power") as responses_df:
        assert collect_shuffle_metrics(responses_df, "shuffleRecordsWritten") == [4]
        assert rows(responses_df.filter("usable")) == rows(
            get_latest_usable_responses(parsed_df, REQUEST_KEY)
        )
    assert read_report(out, "power_failed_responses", "payload_id") == [("203",)]


def test_rerun_does_not_reparse_processed_responses(spark, landing, out):
    parse_calls, merge_calls = [], []

    def parse(payloads_df):
        parse_calls.append(sorted(set(rows(payloads_df, "payload_id"))))
        return traffic.parse_traffic(payloads_df)

    def merge(responses_df):
        merge_calls.append(rows(responses_df, "payload_id"))
        return responses_df

    def run():
        payloads_df = read_payloads(spark, landing.dir, "traffic")
        return rows(
            merge_new_responses(
                payloads_df, parse, merge, traffic.REQUEST, out, "hours"
            )
        )

    landing.add(
        "traffic_payloads",
        [traffic_payload(5, "{}"), traffic_payload(6, "{", window=1)] * 2,
    )
    with stopped_at_commit():
        run()
    assert run() == run() == [(5,)]
    landing.add(
        "traffic_payloads",
        [
            traffic_payload(n, "{}", window=window)
            for n, window in ((1, 0), (2, 1), (5, 0))
        ],
    )
    assert run() == [(2,), (5,)]
    assert parse_calls == [[(5,), (6,)]] * 2 + [[(1,), (2,)]] and merge_calls == [
        [(5,)]
    ] * 2 + [[(2,)]]
    assert read_report(out, "hours_failed_responses", "payload_id", "status") == [
        ("6", "malformed")
    ]


def spy_on_parser(monkeypatch, module, parser_name):
    """Patch a parser with a spy and return a list that records the distinct payload IDs passed to each call."""
    calls, parse = [], getattr(module, parser_name)

    def spy(payloads_df, *args):
        calls.append(
            sorted({payload_id for (payload_id,) in rows(payloads_df, "payload_id")})
        )
        return parse(payloads_df, *args)

    monkeypatch.setattr(module, parser_name, spy)
    return calls


def test_traffic_load_reports_pending_request_failures_without_reparsing(
    spark, landing, out, monkeypatch
):
    parse_calls = spy_on_parser(monkeypatch, traffic, "parse_traffic")
    body = traffic_body(node("2024-01-01T00:00Z", 4))

    def run(*new_payloads):
        landing.add("traffic_payloads", new_payloads)
        volumes = rows(
            traffic_hourly_totals(spark, landing.dir, out, export_csv=False), "volume"
        )
        return volumes, read_report(
            out, "traffic_hourly_totals_failed_responses", "payload_id", "status"
        )

    failed_payloads = [
        traffic_payload(1, body[:-1]),
        traffic_payload(2, "Busy", 503, window=1),
    ]
    assert (
        run(*failed_payloads)
        == run(*failed_payloads)
        == ([], [("1", "malformed"), ("2", "http_error")])
    )
    run(traffic_payload(3, body))
    assert run() == ([(4,)], [("2", "http_error")]) and parse_calls == [
        [1, 2],
        [],
        [3],
        [],
    ]


def test_air_load_reports_empty_years_without_reparsing(
    spark, landing, out, monkeypatch
):
    parse_calls = spy_on_parser(monkeypatch, air_loads, "parse_air")
    body = air_body(air_reading("2024-01-01T00:00Z", 4))

    def run(*new_payloads):
        landing.add("air_payloads", new_payloads)
        values = rows(air_loads.air_measurements(spark, landing.dir, out), "value")
        return values, sorted(
            record["station_id"] for record in read_csv_rows(f"{out}/air_failures.csv")
        )

    retracted_year_payloads = [
        air_payload(2, body),
        air_payload(3, "[]"),
        air_payload(4, body[:-1]),
    ]
    assert run(*retracted_year_payloads, air_payload(5, "[]", station=2)) == (
        [],
        ["1", "2"],
    )
    landing.add("air_hours", [(2, 2024, "NO2", None, 9.0, True)])
    assert run(air_payload(1, body)) == ([(9,)], ["1"]) and parse_calls == [
        [2, 3, 4, 5],
        [],
    ]
    assert read_report(out, "air_measurements_failed_responses", "payload_id") == [
        ("4",)
    ]
