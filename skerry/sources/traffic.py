"""Parsers for road traffic responses: JSON arrays of hourly records with a total and volumes by vehicle length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from skerry.functions.instants import parse_instant
from skerry.operators.execution import evaluate_once
from skerry.sources.documents import with_parsed_json
from skerry.sources.responses import body_if_http_ok

REQUEST = ["id", "window_start", "window_end"]

# Vehicle length bins in metres, using the provider's exact labels. The long bin overlaps the five fine bins.
LENGTH_BINS = [
    "[...,5.6)",
    "[5.6,...)",
    "[5.6,7.6)",
    "[7.6,12.5)",
    "[12.5,16.0)",
    "[16.0,24.0)",
    "[24.0,..)",
]
SHORT_BIN, LONG_BIN, *FINE_BINS = LENGTH_BINS

# Wide enough that summing the volumes in a response cannot overflow and fail the load.
VOLUME_SUM_TYPE = "DECIMAL(38, 0)"
TOTALS_SCHEMA = "id BIGINT, time TIMESTAMP, volume BIGINT, coverage DOUBLE"
BY_LENGTH_SCHEMA = (
    "id BIGINT, time TIMESTAMP, length STRING, volume BIGINT, coverage DOUBLE"
)

# Fields of an hourly record that a job can select; the parser skips the others without materializing them.
TOTAL_FIELD_SCHEMA = "total: STRUCT<coverage: STRUCT<percentage: DOUBLE>, volumeNumbers: STRUCT<volume: BIGINT>>"
BY_LENGTH_FIELD_SCHEMA = f"byLengthRange: ARRAY<STRUCT<lengthRange: STRUCT<representation: STRING>, {TOTAL_FIELD_SCHEMA}>>"


def parse_traffic(payloads: DataFrame, *field_schemas: str) -> DataFrame:
    """Parse the JSON bodies, adding ``usable``, ``is_object`` and ``hours`` (null if there is no array of hours)."""
    edges_type = (
        f"ARRAY<STRUCT<node: STRUCT<{', '.join(['`from`: STRING', *field_schemas])}>>>"
    )
    schema = f"STRUCT<data: STRUCT<trafficData: STRUCT<volume: STRUCT<byHour: STRUCT<edges: {edges_type}>>>>>"
    return with_parsed_json(payloads, body_if_http_ok(), schema).select(
        *payloads.columns,
        col("well_formed").alias("usable"),
        col("document").isNotNull().alias("is_object"),
        col("document.data.trafficData.volume.byHour.edges.node").alias("hours"),
    )


def _measure_columns(total: Column) -> list[Column]:
    return [
        total["volumeNumbers"]["volume"].alias("volume"),
        (total["coverage"]["percentage"] / 100).alias("coverage"),
    ]


def _hours(responses: DataFrame) -> DataFrame:
    hours = responses.select(
        "payload_id", "id", posexplode("hours").alias("position", "hour")
    )
    return evaluate_once(hours, "time", parse_instant(col("hour.from")))


def total_summary() -> dict[str, Column]:
    """Return expressions for the summed ``volume`` and ``last_time`` of a response's ``total_rows``, null if absent."""
    volumes = col("hours.total.volumeNumbers.volume")
    null_sum = lit(None).cast(VOLUME_SUM_TYPE)
    return {
        "volume": aggregate(
            volumes,
            null_sum,
            lambda total, volume: coalesce(total + volume, total, volume),
        ),
        "last_time": array_max(
            transform("hours.from", lambda text: parse_instant(text))
        ),
    }


def length_summary() -> dict[str, Column]:
    """Return an expression counting a response's ``length_rows``, null if it has no array of hours."""

    def add_bin_count(acc: Column, bins: Column) -> Column:
        return acc + when(array_size(bins) > 0, array_size(bins)).otherwise(
            len(LENGTH_BINS)
        )

    return {"length_rows": aggregate("hours.byLengthRange", lit(0), add_bin_count)}


def total_rows(responses: DataFrame) -> DataFrame:
    """Return one row per reported hour, with its ``payload_id`` and array ``position``. Missing values are null."""
    return _hours(responses).select(
        "payload_id", "position", "id", "time", *_measure_columns(col("hour.total"))
    )


def length_rows(responses: DataFrame) -> DataFrame:
    """Return one row per reported hour and length bin, with the array position of each.

    An hour without bins yields seven rows with null measures, one for each of ``LENGTH_BINS``.
    """
    bins = _hours(responses).select(
        "*", posexplode_outer("hour.byLengthRange").alias("at", "bin")
    )
    labels = when(col("at").isNull(), lit(LENGTH_BINS)).otherwise(
        array("bin.lengthRange.representation")
    )
    length = explode(labels).alias("length")
    return bins.select(
        "payload_id",
        "position",
        "at",
        "id",
        "time",
        length,
        *_measure_columns(col("bin.total")),
    )
