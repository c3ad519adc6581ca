"""Jobs that ingest station-year responses into checkpoints and compact the checkpoints into one measurements table."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode_outer,
    when,
)

from skerry.functions.numbers import is_finite
from skerry.operators.execution import broadcast_if_small
from skerry.operators.manifest import pending
from skerry.operators.reshape import conform_to_schema, empty_table, union_by_name
from skerry.session import materialize, meanwhile, resolve_output_dir
from skerry.sources.air import (
    OPEN_READING,
    READING_FIELDS,
    REQUEST,
    SKIPPED_READING,
    parse_air,
    reading_count,
    reading_rows,
)
from skerry.sources.csv_files import Layout, scan_csv
from skerry.sources.files import glob
from skerry.sources.incremental import SERIES_BUCKETS, AppendTables, PartitionedTable
from skerry.sources.inventory import Folder
from skerry.sources.responses import (
    get_latest_usable_responses,
    merge_new_responses,
    open_responses,
    settled_responses,
)
from skerry.sources.sinks import publish_table, report, save_csv, save_table
from skerry.sources.tables import SCHEMAS, read_payloads, read_table

log = logging.getLogger(__name__)

READINGS_SCHEMA = SCHEMAS["air_hours"]
MEASUREMENTS_SCHEMA = "value DOUBLE, qualitycontrolled BOOLEAN, component STRING, id BIGINT, time TIMESTAMP"
CHECKPOINT_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "station_years": "id BIGINT, year INT, payload_id BIGINT, rows BIGINT",
}


def _save_empty_years(responses: DataFrame, out_dir: str) -> DataFrame:
    """Return the station-years with zero ``rows``, and save them if there are any or a previous report exists."""
    empty_years = materialize(
        responses.filter(col("rows") == 0).select(col("id").alias("station_id"), "year")
    )
    if not empty_years.isEmpty() or glob(
        responses.sparkSession, f"{out_dir}/air_failures.csv"
    ):
        save_csv(empty_years, out_dir, "air_failures")
    return empty_years


def air_payload_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the latest usable response for each station-year into readings, and report the failed responses."""
    out_dir = resolve_output_dir(spark, out_dir)
    table_name = "air_payload_readings"
    with settled_responses(
        parse_air(read_payloads(spark, data_dir, "air")), REQUEST, out_dir, table_name
    ) as responses:
        return save_table(
            reading_rows(responses.filter("usable")).drop("payload_id"),
            out_dir,
            table_name,
        )


def air_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the station-years that have no checkpoint and whose response contained no readings."""
    parsed_responses = parse_air(read_payloads(spark, data_dir, "air"), SKIPPED_READING)
    reading_counts = get_latest_usable_responses(
        parsed_responses.withColumn("rows", reading_count()).drop("blocks"), REQUEST
    )
    completed_years = (
        read_table(spark, data_dir, "air_hours").select(*REQUEST).distinct()
    )
    return _save_empty_years(
        reading_counts.join(completed_years, REQUEST, "left_anti"),
        resolve_output_dir(spark, out_dir),
    )


def air_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Checkpoint the new station-years, and rebuild the measurements table from all existing and new checkpoints.

    Responses for completed station-years are skipped, and a rerun parses no response again. A station-year is complete
    only once the commit log for its readings lists it with rows, so one left by an interrupted write is reloaded.
    """
    out_dir, table_name = resolve_output_dir(spark, out_dir), "air_measurements"
    existing_readings = read_table(spark, data_dir, "air_hours")
    checkpoints = AppendTables(
        spark, f"{out_dir}/air_checkpoints", "station_years", CHECKPOINT_SCHEMAS
    )
    completed_years = materialize(existing_readings.select(*REQUEST).distinct())
    high_watermark = when(col("rows") == 0, col("payload_id")).alias("up_to")
    processed_requests = union_by_name(
        [
            completed_years,
            checkpoints.read("station_years").select(*REQUEST, high_watermark),
        ]
    )

    def parse_payloads(new_payloads: DataFrame) -> DataFrame:
        return parse_air(new_payloads).withColumn("rows", reading_count())

    with open_responses(
        read_payloads(spark, data_dir, "air"),
        processed_requests,
        parse_payloads,
        REQUEST,
        out_dir,
        table_name,
    ) as responses:
        checkpoints.append(
            {"station_years": responses, "readings": reading_rows(responses)}
        )
        report(
            responses.filter(col("rows") > 0).select(*REQUEST, "rows"),
            out_dir,
            "air_checkpoints_written",
        )
    loaded_years = (
        checkpoints.read("station_years")
        .groupBy(*REQUEST)
        .agg(F.max("rows").alias("rows"))
    )
    with meanwhile(
        spark,
        lambda: _save_empty_years(
            loaded_years.join(completed_years, REQUEST, "left_anti"), out_dir
        ),
    ):
        return publish_table(
            conform_to_schema(
                existing_readings.unionByName(checkpoints.read("readings")),
                MEASUREMENTS_SCHEMA,
            ),
            out_dir,
            table_name,
        )


def compact_checkpoints(
    spark: SparkSession, checkpoint_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the measurements table from a directory of CSV checkpoints whose headers may differ.

    Each file is read once. Lines that do not match their header or types are quarantined, and files that are empty,
    truncated or lack a known header are reported. If there are no checkpoints, existing tables are left unchanged.
    """
    with scan_csv(Folder(spark, checkpoint_dir), Layout(MEASUREMENTS_SCHEMA)) as scan:
        out_dir = resolve_output_dir(spark, out_dir)
        if not scan.files.isEmpty():
            scan.set_aside(out_dir, "air_checkpoints")
        if scan.files.filter("fault IS NULL").isEmpty():
            log.warning("No checkpoints in %s; no table was written", checkpoint_dir)
            return empty_table(spark, MEASUREMENTS_SCHEMA)
        return publish_table(scan.records.drop("file"), out_dir, "air_measurements")


def replace_station_years(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert whole station-years: return the ``fresh`` readings plus the ``stored`` ones of all other station-years."""
    updated_keys = broadcast_if_small(fresh.select(*REQUEST).distinct())
    return stored.join(updated_keys, REQUEST, "left_anti").unionByName(fresh)


def air_year_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = SERIES_BUCKETS,
) -> DataFrame:
    """Upsert whole station-years into the store from their latest response, and compare the store with the checkpoints.

    Each run first ingests the checkpoints that are new or have grown, unless a response has superseded them. Only the
    affected years and station buckets are rewritten, and no response is parsed twice.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    checkpoint_readings = read_table(spark, data_dir, "air_hours")
    schema = f"payload_id BIGINT, {READINGS_SCHEMA}"
    store = PartitionedTable(
        spark, f"{out_dir}/air_store", schema, col("year"), "id", buckets
    )
    stored_counts = materialize(
        store.read().groupBy(*REQUEST, "payload_id").agg(count("*").alias("held"))
    )
    up_to_date_years = stored_counts.join(
        checkpoint_readings.groupBy(*REQUEST).count(), REQUEST
    ).filter("payload_id IS NOT NULL OR held = count")
    store.merge(
        conform_to_schema(
            pending(checkpoint_readings, up_to_date_years, REQUEST), schema
        ),
        replace_station_years,
    )

    def upsert_responses(responses: DataFrame) -> None:
        store.merge(reading_rows(responses), replace_station_years)

    merge_new_responses(
        read_payloads(spark, data_dir, "air"),
        parse_air,
        upsert_responses,
        REQUEST,
        out_dir,
        "air_year_refresh",
    )
    refreshed_stats = (
        store.read()
        .groupBy(*REQUEST)
        .agg(
            F.max("payload_id").alias("payload_id"),
            count("*").alias("rows_after"),
            count_if("qualitycontrolled").alias("checked_after"),
            F.max(when(is_finite("value"), col("value"))).alias("max_value_after"),
        )
    )
    action = (
        when(col("payload_id").isNull(), "kept")
        .when(col("count").isNull(), "added")
        .otherwise("replaced")
    )
    return refreshed_stats.join(
        checkpoint_readings.groupBy(*REQUEST).count(), REQUEST, "left"
    ).select(
        *REQUEST,
        action.alias("action"),
        coalesce("count", lit(0)).alias("rows_before"),
        "rows_after",
        "checked_after",
        "max_value_after",
    )


def air_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields in the provider's readings per year, to detect schema drift such as added or removed fields."""
    responses = get_latest_usable_responses(
        parse_air(read_payloads(spark, data_dir, "air"), OPEN_READING), REQUEST
    )
    readings = responses.select(*REQUEST, inline("blocks")).select(
        *REQUEST, explode("values").alias("reading")
    )
    fields = readings.filter(col("reading").isNotNull()).select(
        *REQUEST, posexplode_outer("reading").alias("position", "field", "value")
    )
    # Counting each reading under its first field gives the yearly total without a second pass.
    count_aggs = {
        "readings": count("*"),
        "non_null": count("value"),
        "firsts": count_if(coalesce("position", lit(0)) == 0),
    }
    return (
        fields.groupBy("year", "field", "id")
        .agg(*[aggregate.alias(name) for name, aggregate in count_aggs.items()])
        .groupBy("year", "field")
        .agg(
            *[F.sum(name).alias(name) for name in count_aggs],
            count("*").alias("stations"),
        )
        .withColumn(
            "share", col("readings") / F.sum("firsts").over(Window.partitionBy("year"))
        )
        .withColumn("declared", col("field").isin(*READING_FIELDS))
        .filter(col("field").isNotNull())
        .drop("firsts")
    )
