"""Schemas and readers for the landing tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

_RESPONSE_SCHEMA = "fetched_at TIMESTAMP, http_status INT, body STRING"

SCHEMAS = {
    "traffic_hours": "line_no BIGINT, id BIGINT, time TIMESTAMP, volume BIGINT, coverage DOUBLE",
    "length_lines": "line_no BIGINT, line STRING",
    "traffic_payloads": f"payload_id BIGINT, id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, {_RESPONSE_SCHEMA}",
    "air_hours": "id BIGINT, year INT, component STRING, time TIMESTAMP, value DOUBLE, qualitycontrolled BOOLEAN",
    "air_payloads": f"payload_id BIGINT, id BIGINT, year INT, {_RESPONSE_SCHEMA}",
    "power_payloads": (
        "payload_id BIGINT, area STRING, document_type STRING, process_type STRING, "
        f"period_start TIMESTAMP, period_end TIMESTAMP, {_RESPONSE_SCHEMA}"
    ),
    "unit_frames": (
        "frame_id BIGINT, country STRING, day DATE, labels ARRAY<ARRAY<STRING>>, "
        "hours ARRAY<STRUCT<datetime: TIMESTAMP, cells: ARRAY<STRING>>>"
    ),
    "stations": (
        "id BIGINT, network STRING, point_id STRING, name STRING, kind STRING, municipality STRING, "
        "lat DOUBLE, lon DOUBLE, firsttime STRING, lasttime STRING"
    ),
    "registry_pages": "page_id BIGINT, feed STRING, body STRING",
    "cube_cells": (
        "table_id STRING, segment STRING, region STRING, alder STRING, husholdtype STRING, "
        "contentscode STRING, tid STRING, value STRING"
    ),
    "code_changes": (
        "seq BIGINT, old_code STRING, old_name STRING, new_code STRING, new_name STRING, change_occurred STRING"
    ),
    "lookup_docs": "doc_name STRING, body STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_payloads(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw responses of the ``traffic``, ``air`` or ``power`` feed."""
    return read_table(spark, data_dir, f"{feed}_payloads")
