"""Import of a directory of downloaded responses into the payload and registry page tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)

from skerry.operators.execution import broadcast_if_small
from skerry.operators.manifest import pending
from skerry.operators.reshape import conform_to_schema, union_by_name
from skerry.plans.imports.station_ids import has_assigned_ids, remap_air_station_ids
from skerry.session import cached, materialize, resolve_output_dir
from skerry.sources.inventory import Folder
from skerry.sources.landing import read_landed_table
from skerry.sources.sinks import report
from skerry.sources.tables import SCHEMAS

# Maps each target table to the column that stores the log's payload_id.
TARGET_ID_COLUMNS = {
    "traffic_payloads": "payload_id",
    "air_payloads": "payload_id",
    "power_payloads": "payload_id",
    "registry_pages": "page_id",
}
RESPONSE_KEY = ["target", "payload_id"]
REQUEST_SCHEMA = """
    target STRING, payload_id BIGINT, feed STRING, id BIGINT, year INT, window_start TIMESTAMP, window_end TIMESTAMP,
    area STRING, document_type STRING, process_type STRING, period_start TIMESTAMP, period_end TIMESTAMP,
    fetched_at TIMESTAMP, http_status INT
"""
LOG_SCHEMA = f"{REQUEST_SCHEMA}, file STRING, size BIGINT"


def _read_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        read_landed_table(spark, data_dir, table)
        .withColumnRenamed(id_column, "payload_id")
        .withColumn("target", lit(table))
        for table, id_column in TARGET_ID_COLUMNS.items()
    )


def _read_download_log(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Return the distinct download log entries. Lines without a known target table or a payload id are reported."""
    lines = spark.read.text(f"{source_dir}/log").withColumn(
        "entry", from_json("value", LOG_SCHEMA)
    )
    is_valid = (
        col("entry.target").isin(*TARGET_ID_COLUMNS).eqNullSafe(True)
        & col("entry.payload_id").isNotNull()
    )
    report(
        lines.filter(~is_valid).select(col("value").alias("line")),
        out_dir,
        "unreadable_log_lines",
    )
    return materialize(lines.filter(is_valid).select("entry.*").distinct())


def _match_log_to_files(download_log: DataFrame, files: DataFrame) -> DataFrame:
    """Match log entries to files by path, falling back to a unique file name, and add ``found`` and ``fault``."""
    file_info = struct("file", "uri", "size")
    lookup_keys = array_distinct(array("file", substring_index("file", "/", -1)))
    exact_match = F.max(when(col("found.file") == col("file"), col("found")))
    file_lookup = files.select(
        file_info.alias("found"), explode(lookup_keys).alias("file")
    ).groupBy("file")
    file_lookup = file_lookup.agg(
        coalesce(exact_match, when(count("*") == 1, F.max("found"))).alias("found"),
        count("*").alias("files"),
    )
    actual_size = col("found.size")
    logged_size = col("size")
    fault = (
        when(col("file").isNotNull() & col("files").isNull(), "absent")
        .when(col("file").isNotNull() & col("found").isNull(), "ambiguous_name")
        .when(actual_size < logged_size, "half_written")
        .when(actual_size > logged_size, "oversized")
    )
    entries = download_log.join(file_lookup, "file", "left").withColumn("fault", fault)
    valid_entry_count = count_if(col("fault").isNull()).over(
        Window.partitionBy(*RESPONSE_KEY)
    )
    return materialize(
        entries.withColumn(
            "fault", coalesce("fault", when(valid_entry_count > 1, "logged_twice"))
        )
    )


def _report_file_issues(
    entries: DataFrame, new_entries: DataFrame, files: DataFrame, out_dir: str
) -> None:
    report(
        files.join(entries.select("found.file"), "file", "left_anti").select(
            "file", "size"
        ),
        out_dir,
        "unlogged_files",
    )
    report(
        entries.filter("fault = 'absent'").select(*RESPONSE_KEY, "file"),
        out_dir,
        "absent_files",
    )
    fault = coalesce("fault", when(col("found.size") == 0, "empty"))
    file_status = new_entries.select(
        *RESPONSE_KEY,
        "file",
        col("size").alias("logged_size"),
        "found.size",
        fault.alias("fault"),
    )
    report(file_status.filter("fault != 'absent'"), out_dir, "doubtful_files")


def import_responses(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append downloaded responses to the four landing tables, and return their rows with each body's size and hash.

    In the source directory, ``bodies`` holds one file per response and ``log`` holds one JSON line per response,
    following ``LOG_SCHEMA``. An entry's ``file`` is a path relative to ``bodies`` or a unique file name; an entry
    without one has no body. Bodies are stored byte for byte, and files of already imported responses are not reread.

    The following are reported and retried on a later run: files that are not in the log, logged files that are missing
    or differ from their logged ``size``, ambiguous file names, and responses with conflicting log entries. Empty files
    are also reported, but are imported unless the log records a nonzero size.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    folder = Folder(spark, f"{source_dir}/bodies", list_once=True)
    files = folder.files()
    entries = _match_log_to_files(_read_download_log(spark, source_dir, out_dir), files)
    new_entries = materialize(
        pending(entries, _read_landed_responses(spark, out_dir), RESPONSE_KEY)
    )
    _report_file_issues(entries, new_entries, files, out_dir)

    valid_entries = (
        new_entries.filter("fault IS NULL")
        .drop("file", "size")
        .select("*", "found.uri", "found.size")
    )
    with_body = valid_entries.filter("uri IS NOT NULL")
    bodies = folder.contents(with_body).select(
        "uri", octet_length("text").alias("size"), col("text").alias("body")
    )
    without_body = valid_entries.filter("uri IS NULL").withColumn(
        "body", when(col("size") == 0, "")
    )
    with cached(
        bodies.join(broadcast_if_small(with_body), ["uri", "size"]).unionByName(
            without_body
        )
    ) as new_responses:
        for table, id_column in TARGET_ID_COLUMNS.items():
            table_rows = new_responses.filter(col("target") == table).withColumnRenamed(
                "payload_id", id_column
            )
            table_rows = (
                remap_air_station_ids(table_rows, out_dir)
                if table == "air_payloads" and has_assigned_ids(spark, out_dir)
                else table_rows
            )
            conform_to_schema(table_rows, SCHEMAS[table]).write.parquet(
                f"{out_dir}/{table}.parquet", mode="append"
            )
    digest_columns = {
        "body_bytes": octet_length("body"),
        "body_sha256": sha2("body", 256),
    }
    stored_responses = _read_landed_responses(spark, out_dir).withColumns(
        digest_columns
    )
    return conform_to_schema(
        stored_responses, f"{REQUEST_SCHEMA}, body_bytes BIGINT, body_sha256 STRING"
    )
