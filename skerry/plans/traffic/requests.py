"""Traffic download planning: the request windows for each station, and which of them are still pending."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    lit,
)

from skerry.functions.instants import (
    add_hours,
    to_epoch_hour,
    format_hour_at_offset,
    parse_instant,
)
from skerry.operators.execution import broadcast_if_small
from skerry.operators.manifest import explode_windows, window_containing, window_count
from skerry.operators.numbering import add_row_numbers
from skerry.session import resolve_output_dir
from skerry.sources.sinks import save_table
from skerry.sources.tables import read_payloads, read_table
from skerry.sources.traffic import REQUEST, parse_traffic

# Default end time for active stations. Fixed so that plans are reproducible; a live download passes the current time.
AS_OF = datetime(2024, 4, 15, tzinfo=UTC)

# The provider returns at most 100 hours per request and expects the window bounds at UTC offset +01:00.
WINDOW_HOURS = 100
REQUEST_OFFSET_HOURS = 1


def parse_station_spans(stations: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Return the traffic stations with a valid ``start``; a missing or invalid ``end`` defaults to ``as_of``."""
    return (
        stations.filter(col("network") == "traffic")
        .select(
            "id",
            "point_id",
            parse_instant(col("firsttime")).alias("start"),
            coalesce(parse_instant(col("lasttime")), lit(as_of)).alias("end"),
        )
        .filter(col("start").isNotNull())
    )


def filter_from_index(spans: DataFrame, start_index: int) -> DataFrame:
    """Return the stations from ``start_index`` on. ``list_index`` is the row number in id order, not a station id."""
    return add_row_numbers(spans, ["id"], "list_index").filter(
        col("list_index") >= start_index
    )


def generate_request_windows(
    spans: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return one row per station and request window."""
    return explode_windows(spans, col("start"), col("end"), window_hours)


def find_stored_windows(
    hours: DataFrame, spans: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return the ``id`` and ``window_start`` of each window that contains a stored hour.

    A time bucket of one window's length overlaps at most two windows, identified by its earliest and latest hour.
    Hours are pre-aggregated to those two timestamps before the join with the stations.
    """
    bucket_bounds = (
        hours.filter(col("time").isNotNull())
        .groupBy("id", floor(to_epoch_hour("time") / window_hours))
        .agg(array(F.min("time"), F.max("time")).alias("ends"))
        .join(spans, "id")
        .withColumn("time", explode("ends"))
    )
    window_start = window_containing(col("time"), col("start"), window_hours)
    return bucket_bounds.select("id", window_start.alias("window_start")).distinct()


def filter_planned_responses(
    payloads: DataFrame, spans: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Keep the responses that match a planned window, computing the bounds from the much smaller station table."""
    stations = broadcast_if_small(
        spans.select(col("id").alias("station"), "start", "end")
    )
    window_start = col("window_start")
    start = col("start")
    join_conditions = [
        col("id") == col("station"),
        (start <= window_start) & (window_start < col("end")),
        window_start == window_containing(window_start, start, window_hours),
        col("window_end") == add_hours(window_start, window_hours),
    ]
    return payloads.join(stations, join_conditions, "left_semi")


def traffic_request_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Split each station's active period into the windows of a full download, with bounds formatted for the request."""
    return generate_request_windows(
        parse_station_spans(read_table(spark, data_dir, "stations"), as_of),
        window_hours,
    ).select(
        "id",
        "point_id",
        "window_start",
        "window_end",
        format_hour_at_offset(col("window_start"), REQUEST_OFFSET_HOURS).alias(
            "from_text"
        ),
        format_hour_at_offset(col("window_end"), REQUEST_OFFSET_HOURS).alias("to_text"),
    )


def traffic_resume_from_index(
    spark: SparkSession,
    data_dir: str,
    *,
    start_index: int = 2,
    as_of: datetime = AS_OF,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """List the stations that a download resumed at ``start_index`` will process, with their window counts."""
    remaining = filter_from_index(
        parse_station_spans(read_table(spark, data_dir, "stations"), as_of), start_index
    )
    num_windows = window_count(col("start"), col("end"), window_hours)
    return remaining.select(
        "list_index", "id", "point_id", num_windows.alias("windows")
    )


def traffic_pending_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Write the windows that have neither a stored hour nor a successful response, with their attempt counts."""
    window_keys = ["id", "window_start"]
    spans = parse_station_spans(read_table(spark, data_dir, "stations"), as_of)
    attempts = (
        parse_traffic(read_payloads(spark, data_dir, "traffic"))
        .groupBy(*window_keys)
        .agg(
            count_distinct("payload_id").alias("attempts"),
            bool_or(col("hours").isNotNull()).alias("answered"),
        )
    )
    pending = (
        generate_request_windows(spans, window_hours)
        .join(
            find_stored_windows(
                read_table(spark, data_dir, "traffic_hours"), spans, window_hours
            ),
            window_keys,
            "left_anti",
        )
        .join(attempts, window_keys, "left")
        .filter(~col("answered").eqNullSafe(True))
        .select(*REQUEST, coalesce("attempts", lit(0)).alias("attempts"))
    )
    return save_table(
        pending, resolve_output_dir(spark, out_dir), "traffic_pending_windows"
    )
