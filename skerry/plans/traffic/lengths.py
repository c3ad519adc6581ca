"""Traffic volumes by vehicle length, parsed from a legacy CSV file whose length labels contain an unquoted comma."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    element_at,
    max_by,
    split,
    try_divide,
    when,
)

from skerry.functions.instants import local_month, parse_instant
from skerry.functions.text import non_empty
from skerry.operators.execution import evaluate_once, prevent_broadcast
from skerry.operators.reshape import pivot_columns, union_by_name
from skerry.plans.traffic.hours import (
    STATION_HOUR_KEY,
    MeasureUpsertTable,
    get_latest_records,
)
from skerry.session import resolve_output_dir
from skerry.sources import traffic
from skerry.sources.incremental import SERIES_BUCKETS
from skerry.sources.responses import merge_new_responses
from skerry.sources.sinks import save_table
from skerry.sources.tables import read_payloads, read_table
from skerry.sources.traffic import FINE_BINS, LENGTH_BINS, LONG_BIN, SHORT_BIN

# Fields: id, time, length label, volume, coverage. A CSV reader would misalign the last two or accept truncated lines.
VALID_LINE_PATTERN = (
    r"\A\d{1,18},[^,]*+,(?:None|\[[\d.]++,[\d.]++\)),\d{0,18},(?:\d++(?:\.\d++)?)?\z"
)
BIN_COLUMNS = {label: f"bin_{index}" for index, label in enumerate(LENGTH_BINS)}


def parse_lines(lines: DataFrame, *more: str) -> DataFrame:
    """Parse valid lines into typed fields, add a ``good`` validity flag, and pass through the columns in ``more``."""
    line, fields = col("line"), col("fields")
    with_fields = evaluate_once(
        lines, "fields", when(line.rlike(VALID_LINE_PATTERN), split(line, ","))
    )
    with_time = evaluate_once(with_fields, "time", parse_instant(fields[1]))
    return with_time.select(
        "line_no",
        fields[0].cast("bigint").alias("id"),
        "time",
        when(fields[2] != "None", concat_ws(",", fields[2], fields[3])).alias("length"),
        non_empty(element_at(fields, -2)).cast("bigint").alias("volume"),
        non_empty(element_at(fields, -1)).cast("double").alias("coverage"),
        "line",
        (col("time").isNotNull() | fields[1].eqNullSafe("")).alias("good"),
        *more,
    )


def _bin_column(label: str) -> Column:
    return col(BIN_COLUMNS[label])


def _pivot_length_bins(lines: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Deduplicate and pivot in one aggregation, returning each bin's latest volume per station-hour."""
    columns = {label: BIN_COLUMNS[label] for label in labels}
    return (
        parse_lines(lines)
        .filter(col("time").isNotNull() & col("length").isin(*labels))
        .groupBy(*STATION_HOUR_KEY)
        .agg(
            *pivot_columns(
                "length",
                col("line_no"),
                columns,
                lambda line_no: max_by("volume", line_no),
            )
        )
    )


def parse_and_quarantine_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Return valid lines as typed rows and quarantine malformed lines unchanged."""
    parsed = parse_lines(lines)
    save_table(
        parsed.filter(~col("good")).select("line_no", "line"),
        out_dir,
        "quarantine/length_lines",
    )
    return parsed.filter("good").drop("line", "good")


def length_lines_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the legacy by-length file as a typed table and quarantine malformed lines unchanged."""
    out_dir = resolve_output_dir(spark, out_dir)
    repaired = parse_and_quarantine_lines(
        read_table(spark, data_dir, "length_lines"), out_dir
    )
    return save_table(repaired, out_dir, "length_lines_repaired")


def traffic_length_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = SERIES_BUCKETS,
) -> DataFrame:
    """Upsert the repaired by-length lines and landed responses into one table. Reruns merge only new data.

    Malformed lines are quarantined, as are rows from either source with a null time or length.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    has_key = col("time").isNotNull() & col("length").isNotNull()
    lines = parse_and_quarantine_lines(
        read_table(spark, data_dir, "length_lines"), out_dir
    )
    table = MeasureUpsertTable(
        spark, f"{out_dir}/traffic_lengths_merged", traffic.BY_LENGTH_SCHEMA, buckets
    )
    table.add_lines(lines.filter(has_key))

    def parse(payloads: DataFrame) -> DataFrame:
        return traffic.parse_traffic(payloads, traffic.BY_LENGTH_FIELD_SCHEMA)

    def upsert(responses: DataFrame) -> DataFrame:
        table.add_answers(
            traffic.length_rows(responses).filter(has_key), "position", "at"
        )
        return traffic.length_rows(responses).filter(~has_key)

    payloads = read_payloads(spark, data_dir, "traffic")
    schema = f"payload_id BIGINT, position INT, at INT, {traffic.BY_LENGTH_SCHEMA}"
    rejected = merge_new_responses(
        payloads,
        parse,
        upsert,
        traffic.REQUEST,
        out_dir,
        "traffic_length_upsert",
        schema,
    )
    save_table(
        union_by_name([lines.filter(~has_key), rejected]),
        out_dir,
        "quarantine/unkeyed_length_rows",
    )
    return table.read()


def heavy_vehicle_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly share of long vehicles from the two non-overlapping coarse bins."""
    short_volume = _bin_column(SHORT_BIN)
    long_volume = _bin_column(LONG_BIN)
    lines = read_table(spark, data_dir, "length_lines")
    coarse_lines = lines.filter(
        col("line").contains(SHORT_BIN) | col("line").contains(LONG_BIN)
    )
    return (
        _pivot_length_bins(coarse_lines, [SHORT_BIN, LONG_BIN])
        .filter(short_volume.isNotNull() & long_volume.isNotNull())
        .groupBy("id", local_month("time").alias("month"))
        .agg(
            count("*").alias("hours"),
            F.sum(short_volume).alias("short_volume"),
            F.sum(long_volume).alias("long_volume"),
        )
        .withColumn(
            "long_share",
            try_divide("long_volume", col("short_volume") + col("long_volume")),
        )
    )


def length_bin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours where the coarse bins do not sum to the hourly total or the fine bins do not sum to the long bin."""
    bin_sums = _pivot_length_bins(
        read_table(spark, data_dir, "length_lines"), LENGTH_BINS
    ).select(
        *STATION_HOUR_KEY,
        (_bin_column(SHORT_BIN) + _bin_column(LONG_BIN)).alias("coarse_sum"),
        _bin_column(LONG_BIN).alias("long_volume"),
        reduce(add, map(_bin_column, FINE_BINS)).alias("fine_sum"),
    )
    totals = get_latest_records(
        read_table(spark, data_dir, "traffic_hours")
    ).withColumnRenamed("volume", "total")
    has_total_mismatch = col("coarse_sum").isNotNull() & ~col("coarse_sum").eqNullSafe(
        col("total")
    )
    return (
        bin_sums.join(prevent_broadcast(totals), STATION_HOUR_KEY, "left")
        .filter(has_total_mismatch | (col("fine_sum") != col("long_volume")))
        .select(*STATION_HOUR_KEY, "total", "coarse_sum", "long_volume", "fine_sum")
    )
