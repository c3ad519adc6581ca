"""Classification of the landed responses from all feeds as usable or by type of failure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, count, lit, when

from skerry.operators.execution import evaluate_once
from skerry.operators.reshape import union_by_name
from skerry.operators.versions import get_latest_rows
from skerry.session import cached, resolve_output_dir
from skerry.sources.air import SKIPPED_READING, parse_air, reading_count
from skerry.sources.documents import count_elements
from skerry.sources.market import (
    ACKNOWLEDGEMENT,
    ROSTER_DOCUMENT,
    validate_market_responses,
)
from skerry.sources.responses import failure_reason
from skerry.sources.sinks import report, save_table
from skerry.sources.tables import read_payloads
from skerry.sources.traffic import parse_traffic

OK = "ok"


def _classify_responses(
    payloads: DataFrame, parsed: DataFrame, record_count: Column, is_no_data: Column
) -> DataFrame:
    """Add ``status`` and ``records`` and deduplicate responses. Bodies of OK responses are dropped pre-shuffle."""
    status = coalesce(
        when(is_no_data, "no_data"),
        failure_reason(),
        when(col("records") > 0, OK).otherwise("empty"),
    )
    is_ok = col("status") == OK
    classified = (
        evaluate_once(
            parsed, "records", when(col("usable"), record_count).cast("bigint")
        )
        .select(*payloads.columns, status.alias("status"), "records")
        .withColumns(
            {
                "body": when(~is_ok, col("body")),
                "records": when(is_ok, col("records")).otherwise(0),
            }
        )
    )
    return get_latest_rows(classified, ["payload_id"], "fetched_at")


def classify_traffic(payloads: DataFrame) -> DataFrame:
    """Classify traffic responses, counting each hour as a record."""
    parsed = parse_traffic(payloads).withColumn("usable", col("is_object"))
    return _classify_responses(payloads, parsed, array_size("hours"), lit(False))


def classify_air(payloads: DataFrame) -> DataFrame:
    """Classify air-quality responses, counting each reading as a record."""
    return _classify_responses(
        payloads, parse_air(payloads, SKIPPED_READING), reading_count(), lit(False)
    )


def classify_power(payloads: DataFrame) -> DataFrame:
    """Classify market responses, counting resources or points as records. An acknowledgement means no data."""
    body = col("body")
    is_roster = col("document_type") == ROSTER_DOCUMENT
    record_count = when(
        is_roster, count_elements(body, "RegisteredResource")
    ).otherwise(col("points"))
    is_no_data = col("http_status").isin(200, 400) & body.contains(ACKNOWLEDGEMENT)
    return _classify_responses(
        payloads, validate_market_responses(payloads), record_count, is_no_data
    )


def payload_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every response, quarantine the unusable ones with their request and body, and report status counts."""
    out_dir = resolve_output_dir(spark, out_dir)
    classifiers = {
        "traffic": classify_traffic,
        "air": classify_air,
        "power": classify_power,
    }
    responses = union_by_name(
        classify(read_payloads(spark, data_dir, feed)).withColumn("feed", lit(feed))
        for feed, classify in classifiers.items()
    )
    with cached(responses):
        save_table(
            responses.filter(col("status") != OK).drop("records"),
            out_dir,
            "quarantine/responses",
        )
        table = save_table(
            responses.select("feed", "payload_id", "status", "records"),
            out_dir,
            "payload_triage",
        )
    report(
        table.groupBy("feed", "status").agg(count("*").alias("responses")),
        out_dir,
        "payload_statuses",
    )
    return table
