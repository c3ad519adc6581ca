"""Streaming ingestion that appends each response's rows exactly once, despite duplicate or late deliveries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, spark_partition_id, struct, when

from skerry.operators.reshape import conform_to_schema, union_by_name
from skerry.plans.traffic.loads import BY_LENGTH, TOTALS
from skerry.session import cached, resolve_output_dir
from skerry.sources.air import parse_air, reading_rows
from skerry.sources.incremental import AppendTables
from skerry.sources.responses import deduplicate_responses, failure_reason
from skerry.sources.tables import SCHEMAS
from skerry.sources.traffic import parse_traffic
from skerry.streaming.file_sink import SinkTables
from skerry.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_foreach_batch,
)

DEDUP_SALT_BUCKETS = 16

Transform = Callable[[DataFrame], DataFrame]


def ingest_responses(
    spark: SparkSession,
    data_dir: str,
    source_table: str,
    job_dir: str,
    parse: Transform,
    targets: Mapping[str, tuple[str, Transform]],
    pace: TriggerConfig,
) -> AppendTables:
    """Parse each new response once and append it to all ``targets``, a mapping of table name to (schema, transform).

    Failed responses go to the ``quarantine`` table. The ``responses`` table commits each batch and records the
    processed payload ids, so the stream needs neither unbounded state nor a watermark that would drop backfills.
    """
    schemas = {
        name: f"payload_id BIGINT, {schema}" for name, (schema, _) in targets.items()
    }
    schemas |= {
        "responses": "payload_id BIGINT",
        "quarantine": f"{SCHEMAS[source_table]}, status STRING",
    }
    store = AppendTables(spark, job_dir, "responses", schemas)

    def append_batch(batch: DataFrame) -> None:
        with cached(
            deduplicate_responses(parse(store.pending(batch, ["payload_id"])))
        ) as responses:
            failed_df = responses.filter(~col("usable")).withColumn(
                "status", failure_reason()
            )
            target_dfs = {
                name: transform(responses.filter("usable"))
                for name, (_, transform) in targets.items()
            }
            store.append(
                {"responses": responses, "quarantine": failed_df, **target_dfs}
            )

    run_foreach_batch(spark, data_dir, source_table, job_dir, append_batch, pace)
    return store


def deduplicate_stream(payloads: DataFrame, salts: int) -> DataFrame:
    """Deduplicate a stream by ``payload_id``, keeping the first arrival. The state store holds only the keys.

    There is no watermark, since a backfill may be decades old. Duplicates are first dropped within each of ``salts``
    salt buckets, so that a response delivered a million times does not skew a single task.
    """
    salted = payloads.withColumn("salt", spark_partition_id() % salts).dropDuplicates(
        ["payload_id", "salt"]
    )
    return salted.drop("salt").dropDuplicates(["payload_id"])


def open_air_ingest_tables(spark: SparkSession, out_dir: str) -> SinkTables:
    """Open the ``readings`` and ``quarantine`` tables that ``stream_air_ingest`` writes under ``out_dir``."""
    schemas = {
        "readings": f"payload_id BIGINT, {SCHEMAS['air_hours']}",
        "quarantine": f"{SCHEMAS['air_payloads']}, status STRING",
    }
    return SinkTables(spark, f"{out_dir}/stream_air_ingest", schemas)


def _extract_readings_and_failures(responses: DataFrame) -> DataFrame:
    """Build the rows of both tables in one pass, representing each failed response as one placeholder reading."""
    is_usable = col("usable")
    placeholder = from_json(
        lit('[{"values": [{}]}]'), responses.schema["blocks"].dataType
    )
    failure_details = when(
        ~is_usable,
        struct("fetched_at", "http_status", "body", failure_reason().alias("status")),
    )
    padded_df = responses.withColumns(
        {
            "blocks": when(is_usable, col("blocks")).otherwise(placeholder),
            "failed": failure_details,
        }
    )
    target = when(col("failed").isNull(), "readings").otherwise("quarantine")
    return (
        reading_rows(padded_df, "failed")
        .select("*", "failed.*", target.alias("target"))
        .drop("failed")
    )


def stream_air_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    salts: int = DEDUP_SALT_BUCKETS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append the readings of incoming air-quality responses to one table, and quarantine the failed responses.

    A batch never reads the output of earlier batches, and duplicate responses are dropped before parsing.
    """
    tables = open_air_ingest_tables(spark, resolve_output_dir(spark, out_dir))
    responses = parse_air(
        deduplicate_stream(
            read_table_stream(spark, data_dir, "air_payloads", pace), salts
        )
    )
    tables.fill(_extract_readings_and_failures(responses), pace)
    return tables.read("readings")


def stream_traffic_fan_out(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Fan out one stream to the hourly totals and by-length tables, committing each response to both atomically."""

    def parse(payloads: DataFrame) -> DataFrame:
        return parse_traffic(payloads, TOTALS.part, BY_LENGTH.part)

    job_dir = f"{resolve_output_dir(spark, out_dir)}/stream_traffic_fan_out"
    targets = {table.name: (table.schema, table.rows) for table in (TOTALS, BY_LENGTH)}
    store = ingest_responses(
        spark, data_dir, "traffic_payloads", job_dir, parse, targets, pace
    )
    combined_df = union_by_name(
        store.read(name).withColumn("target", lit(name)) for name in targets
    )
    return conform_to_schema(
        combined_df, f"target STRING, payload_id BIGINT, {BY_LENGTH.schema}"
    )
