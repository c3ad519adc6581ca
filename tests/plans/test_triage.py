"""Tests for response triage. The error responses and malformed bodies are synthetic."""

from collections import Counter

from skerry.plans.linked import payload_triage
from skerry.sources.market import GENERATION
from tests.builders import (
    air_body,
    air_payload,
    market_document_xml,
    period,
    power_payload,
    series,
    traffic_body,
    traffic_payload,
)
from tests.support import sort_nulls_first, read_report, rows

ACKNOWLEDGEMENT_XML = "<Acknowledgement_MarketDocument>"
DOCUMENT_WITH_POINTS = market_document_xml(
    series(None, period(None, "PT1H", 1, "<Point/>"))
)
CASES = {
    "traffic": [
        (200, traffic_body(None, None), "ok", 2),
        (200, '{"errors": []}', "empty", 0),
        (200, "[]", "malformed", 0),
        (200, None, "malformed", 0),
        (None, traffic_body(None), "http_error", 0),
    ],
    "air": [
        (200, air_body(None, {}, 3), "ok", 3),
        (200, "[{}]", "empty", 0),
        (200, "{}", "malformed", 0),
    ],
    "power": [
        (200, DOCUMENT_WITH_POINTS, "ok", 2),
        (200, DOCUMENT_WITH_POINTS[:-1], "malformed", 0),
        (200, "<html/>", "empty", 0),
        (400, ACKNOWLEDGEMENT_XML, "no_data", 0),
        (500, ACKNOWLEDGEMENT_XML, "http_error", 0),
    ],
}


def test_triage_assigns_first_matching_status_to_each_response(spark, landing, out):
    builders = {
        "traffic": traffic_payload,
        "air": air_payload,
        "power": lambda n, *args: power_payload(n, GENERATION, *args),
    }
    cases = [
        (feed, payload_id, *case)
        for feed, feed_cases in CASES.items()
        for payload_id, case in enumerate(feed_cases)
    ]
    for feed, payload_id, http_status, body, *_ in cases:
        landing.add(
            f"{feed}_payloads", [builders[feed](payload_id, body, http_status)] * 2
        )

    assert rows(payload_triage(spark, landing.dir, out)) == sorted(
        (feed, payload_id, *result) for feed, payload_id, _, _, *result in cases
    )
    quarantined = rows(
        spark.read.parquet(f"{out}/quarantine/responses.parquet"),
        "feed",
        "body",
        "status",
    )
    assert quarantined == sort_nulls_first(
        (feed, body, status) for feed, _, _, body, status, _ in cases if status != "ok"
    )
    status_counts = Counter((feed, status) for feed, *_, status, _ in cases)
    assert read_report(
        out, "payload_statuses", "feed", "status", "responses"
    ) == sorted((*key, str(count)) for key, count in status_counts.items())
