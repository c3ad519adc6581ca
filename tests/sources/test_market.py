"""Tests for parsing electricity market documents."""

from skerry.sources.market import (
    has_points,
    explode_market_points,
    parse_market_responses,
)
from skerry.sources.tables import read_payloads
from tests.support import rows, sample_dir


def test_has_points_matches_presence_of_exploded_rows(spark):
    responses_df = parse_market_responses(
        read_payloads(spark, sample_dir("sf0.01"), "power")
    ).filter("usable")
    ids_with_points = {
        payload_id
        for (payload_id,) in rows(explode_market_points(responses_df), "payload_id")
    }
    actual = rows(responses_df.select("payload_id", has_points().alias("has_points")))
    assert actual == [
        (payload_id, payload_id in ids_with_points) for payload_id, _ in actual
    ]
    assert {flag for _, flag in actual} == {True, False}
