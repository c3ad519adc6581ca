"""Parsers for electricity market documents: XML time series of generation, capacity and load."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    get,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)

from skerry.functions.instants import add_minutes, parse_instant
from skerry.functions.numbers import parse_integer, parse_number
from skerry.operators.execution import evaluate_once, let
from skerry.sources.documents import (
    count_elements,
    strip_opaque_sections,
    with_parsed_xml,
)
from skerry.sources.responses import body_if_http_ok

REQUEST_KEY = ["area", "document_type", "process_type", "period_start", "period_end"]
ACKNOWLEDGEMENT = "Acknowledgement_MarketDocument"

# The (document type, process type) codes that identify each market product.
GENERATION = ("A75", "A16")
CAPACITY = ("A68", "A33")
FORECAST = ("A71", "A33")
DAY_AHEAD_LOAD = ("A65", "A01")
ACTUAL_LOAD = ("A65", "A16")
ROSTER_DOCUMENT = "A73"

SERIES_SCHEMA = """
    TimeSeries ARRAY<STRUCT<
        MktPSRType: STRUCT<psrType: STRING>,
        Period: ARRAY<STRUCT<
            timeInterval: STRUCT<start: STRING>,
            resolution: STRING,
            Point: ARRAY<STRUCT<position: STRING, quantity: STRING>>,
            _VALUE: ARRAY<STRING>>>>>
"""

# Points of this simple form make up nearly all of a document. Rewriting them as sentinel-prefixed text,
# "position quantity;", makes parsing three times as fast. Points of any other form are left to the XML parser.
_SIMPLE_POINT_PATTERN = (
    r"<(\w++:|)Point>\s*+<\1position>(\d{1,9})</\1position>"
    r"\s*+<\1quantity>(\d{1,15}(?:\.\d++)?)</\1quantity>\s*+</\1Point>\s*+"
)
_POINT_SENTINEL = "\x7f"


def is_product(*products: tuple[str, str]) -> Column:
    """Return a predicate matching responses that were requested for any of the given products."""
    document_type = col("document_type")
    process_type = col("process_type")
    return reduce(
        or_,
        [
            (document_type == codes[0]) & (process_type == codes[1])
            for codes in products
        ],
    )


def _parse_xml_bodies(payloads: DataFrame, schema: str) -> DataFrame:
    """Parse the XML bodies, first compacting the simple points in those flagged as ``plain``.

    A body is ``plain`` only if it has no sentinel, no character reference that could decode to one, and no ``<!``
    section (such as a comment or CDATA) that could enclose a point.
    """
    body = body_if_http_ok()
    flagged_df = evaluate_once(
        payloads,
        "plain",
        ~(body.contains(_POINT_SENTINEL) | body.contains("&#") | body.contains("<!")),
    )
    xml = when(
        col("plain"),
        regexp_replace(body, _SIMPLE_POINT_PATTERN, f"{_POINT_SENTINEL}$2 $3;"),
    ).otherwise(body)
    compacted_df = evaluate_once(flagged_df, "xml", xml)
    return with_parsed_xml(compacted_df, col("xml"), schema).withColumnRenamed(
        "well_formed", "usable"
    )


def parse_market_responses(
    payloads: DataFrame, *products: tuple[str, str]
) -> DataFrame:
    """Parse the responses for the given products (all by default), adding ``usable``, ``plain`` and ``series``.

    ``series`` is null for acknowledgement documents.
    """
    series = when(col("root") != ACKNOWLEDGEMENT, col("document.TimeSeries"))
    documents = _parse_xml_bodies(
        payloads.filter(is_product(*products)) if products else payloads, SERIES_SCHEMA
    )
    return documents.select(
        *payloads.columns, "usable", "plain", series.alias("series")
    )


def validate_market_responses(payloads: DataFrame) -> DataFrame:
    """Add ``usable``, the ``root`` element name and the count of ``points``, valid or not, to any market response."""
    xml = col("xml")
    compacted_count = when(
        col("plain"), regexp_count(strip_opaque_sections(xml), lit(_POINT_SENTINEL))
    ).otherwise(0)
    point_count = count_elements(xml, "Point") + compacted_count
    return _parse_xml_bodies(payloads, "mRID STRING").select(
        *payloads.columns, "usable", "root", point_count.alias("points")
    )


def parse_resolution_minutes(resolution: Column) -> Column:
    """Convert a ``PTnM`` or ``PTnH`` resolution to minutes, defaulting to 60 for any other format."""
    amount = regexp_extract(resolution, r"\d+", 0).try_cast("int").cast("bigint")
    minutes_per_unit = when(resolution.rlike(r"\APT\d+M\z"), 1).when(
        resolution.rlike(r"\APT\d+H\z"), 60
    )
    return coalesce(amount * minutes_per_unit, lit(60))


def _parse_period(period: Column) -> Column:
    """Parse a period into ``start``, resolution in ``minutes``, and ``points`` as "position quantity" strings."""

    def encode_point(point: Column) -> Column:
        position = parse_integer(point["position"], "int")
        quantity = parse_number(point["quantity"])
        return concat(position.cast("string"), lit(" "), quantity.cast("string"))

    compacted_text = concat_ws("", when(col("plain"), period["_VALUE"]))
    simple_points = regexp_extract_all(
        compacted_text, lit(f"{_POINT_SENTINEL}([^;]*+);")
    )
    xml_points = coalesce(transform(period["Point"], encode_point), array())
    return struct(
        parse_instant(period["timeInterval"]["start"]).alias("start"),
        parse_resolution_minutes(period["resolution"]).alias("minutes"),
        concat(simple_points, xml_points).alias("points"),
    )


def _steps(point: Column) -> Column:
    return substring_index(point, " ", 1).try_cast("bigint") - 1


def _point_time(point: Column, start: Column, minutes: Column) -> Column:
    return when(_steps(point) >= 0, add_minutes(start, _steps(point) * minutes))


def has_points() -> Column:
    """Return whether ``explode_market_points`` yields any row for a response, short-circuiting on the first match."""

    def has_timestamped_point(period: Column) -> Column:
        return exists(
            period.points,
            lambda point: _point_time(point, period.start, period.minutes).isNotNull(),
        )

    def series_has_points(series: Column) -> Column:
        return exists(
            series["Period"],
            lambda period: let(_parse_period(period), has_timestamped_point),
        )

    return exists("series", series_has_points).eqNullSafe(True)


def explode_market_points(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per point with a timestamp and a finite quantity, dropping invalid points individually.

    The output has ``payload_id``, the request key, ``extra_cols``, ``psrtype``, ``quantity``, the actual ``timestamp``
    and ``legacy_timestamp``. The latter matches older exports, which treated every point as hourly from the first
    period start in its series.
    """
    key_cols = ["payload_id", *REQUEST_KEY, *extra_cols]
    series = responses.select(*key_cols, "plain", inline("series"))
    points = (
        evaluate_once(series, "periods", transform("Period", _parse_period))
        .withColumn("first_start", get(array_compact("periods.start"), 0))
        .select(
            *key_cols,
            col("MktPSRType.psrType").alias("psrtype"),
            "first_start",
            inline("periods"),
        )
        .withColumn("point", explode("points"))
    )
    point = col("point")
    return (
        evaluate_once(
            points, "timestamp", _point_time(point, col("start"), col("minutes"))
        )
        .filter(col("timestamp").isNotNull())
        .select(
            *key_cols,
            "psrtype",
            substring_index("point", " ", -1).try_cast("double").alias("quantity"),
            "timestamp",
            add_minutes(col("first_start"), _steps(point) * 60).alias(
                "legacy_timestamp"
            ),
        )
    )
