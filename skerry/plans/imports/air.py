"""Incremental ingestion of air quality checkpoints, and import of a full archive with its stations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline_outer,
    isnull,
    lit,
    regexp_extract,
    when,
)

from skerry.functions.numbers import parse_integer, parse_number
from skerry.functions.text import non_empty
from skerry.operators.execution import broadcast_if_small
from skerry.operators.manifest import pending
from skerry.operators.reshape import union_by_name
from skerry.plans.air.loads import MEASUREMENTS_SCHEMA
from skerry.plans.imports.station_ids import (
    read_assigned_ids,
    has_assigned_ids,
    remap_air_station_ids,
)
from skerry.plans.imports.stations import (
    AIR_FILE,
    AIR_HEADERS,
    TRAFFIC_FILE,
    TRAFFIC_HEADERS,
    import_stations,
)
from skerry.session import materialize, resolve_output_dir
from skerry.sources.air import REQUEST, parse_air, reading_rows
from skerry.sources.csv_files import Headers, Layout, scan_csv
from skerry.sources.inventory import Folder, extract_partition_value
from skerry.sources.landing import LandedTables, append_new_rows, read_landed_table
from skerry.sources.responses import get_latest_usable_responses
from skerry.sources.sinks import report
from skerry.sources.tables import SCHEMAS

READINGS = "air_hours"
MISFITS = "quarantine/air_checkpoint_lines"
LEDGER = "imported/air_checkpoints"
SYNCED_SCHEMAS = {
    READINGS: f"{SCHEMAS[READINGS]}, further ARRAY<STRUCT<field: STRING, text: STRING>>",
    MISFITS: "file STRING, line STRING, fault STRING",
    LEDGER: "file STRING, size BIGINT, records BIGINT, misfits BIGINT, further ARRAY<STRING>",
}
# Matches file names such as measurements_7_2024.csv.gz. The station id is optional.
CHECKPOINT_NAME_PATTERN = r"(?:(\d+)_)?(\d{4})(?:\.\p{Alpha}\w*)+\z"


def _parse_path_value(key: str, group: int, data_type: str) -> Column:
    filename_value = regexp_extract("file", CHECKPOINT_NAME_PATTERN, group)
    return parse_integer(
        coalesce(extract_partition_value("file", key), filename_value), data_type
    )


def _resolve_station_id() -> Column:
    return coalesce("id", _parse_path_value("id", 1, "bigint"))


def _ingest_new_checkpoints(
    folder: Folder, tables: LandedTables, renumber: bool
) -> None:
    """Append complete checkpoints that are not yet in the ledger, and report deferred or modified files."""
    imported_files = tables.read(LEDGER).select("file", col("size").alias("taken_size"))
    source_files = materialize(folder.files().join(imported_files, "file", "left"))
    changed_files = source_files.filter(col("size") != col("taken_size")).withColumn(
        "fault", lit("changed_since_import")
    )
    layout = Layout(
        MEASUREMENTS_SCHEMA,
        condition=lambda: _resolve_station_id().isNotNull(),
        further=True,
    )
    with scan_csv(
        folder, layout, source_files.filter("taken_size IS NULL").drop("taken_size")
    ) as scan:
        fault = coalesce(
            "fault",
            when(~col("ended"), "unfinished").when(col("year").isNull(), "path"),
        )
        files = scan.files.withColumn(
            "year", _parse_path_value("year", 2, "int")
        ).withColumn("fault", fault)
        valid_files = files.filter("fault IS NULL")
        if not (valid_files.isEmpty() and tables.exist()):
            file_years = broadcast_if_small(valid_files.select("file", "year"))
            readings = scan.records.join(file_years, "file").withColumn(
                "id", _resolve_station_id()
            )
            readings = (
                remap_air_station_ids(readings, tables.folder) if renumber else readings
            )
            tables.append(
                {
                    READINGS: readings,
                    MISFITS: scan.misfits.join(file_years, "file"),
                    LEDGER: valid_files,
                }
            )
    invalid_files = union_by_name(
        [files.filter("fault IS NOT NULL"), changed_files]
    ).select("file", "size", "fault")
    report(invalid_files, tables.folder, "unreadable_air_checkpoints")
    extra_columns = tables.read(LEDGER).select(
        explode(array_distinct("further")).alias("field")
    )
    report(
        extra_columns.groupBy("field").agg(count("*").alias("files")),
        tables.folder,
        "further_air_columns",
    )


def sync_air_checkpoints(
    spark: SparkSession, checkpoint_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load CSV checkpoints into ``air_hours``, and return it with extra columns exploded into rows.

    Each checkpoint holds one station-year, identified by ``id=`` and ``year=`` partition directories or by a file name
    suffix such as ``7_2024.csv``. Only new files are read. Columns are matched by name, and those not in the schema are
    stored with their reading. Empty or truncated files are reported and retried on a later run; lines that do not match
    their header are quarantined. If stations have been imported into the output directory, readings are remapped to
    the assigned station ids.
    """
    tables = LandedTables(spark, resolve_output_dir(spark, out_dir), SYNCED_SCHEMAS)
    _ingest_new_checkpoints(
        Folder(spark, checkpoint_dir), tables, has_assigned_ids(spark, tables.folder)
    )
    exploded = tables.read(READINGS).select("*", inline_outer("further"))
    exploded = exploded.withColumn("number_value", parse_number(col("text")))
    return exploded.withColumn(
        "text_value", when(isnull("number_value"), col("text"))
    ).drop("further", "text")


def import_air_archive(
    spark: SparkSession,
    stations_dir: str,
    checkpoint_dir: str,
    responses_dir: str,
    out_dir: str | None = None,
    *,
    traffic_file: str = TRAFFIC_FILE,
    air_file: str = AIR_FILE,
    traffic_headers: Headers = TRAFFIC_HEADERS,
    air_headers: Headers = AIR_HEADERS,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Import both station files, the air checkpoints and the landed ``air_payloads`` under globally unique station ids.

    Returns every measurement with its source id (``saved_id``) and station attributes. Readings with no matching
    station are kept and reported. The import can be rerun as stations, checkpoints and responses are added; assigned
    ids never change.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    path_options = {
        "traffic_file": traffic_file,
        "air_file": air_file,
        "lookup_dir": lookup_dir,
    }
    stations = import_stations(
        spark,
        stations_dir,
        out_dir,
        traffic_headers=traffic_headers,
        air_headers=air_headers,
        **path_options,
    )
    _ingest_new_checkpoints(
        Folder(spark, checkpoint_dir),
        LandedTables(spark, out_dir, SYNCED_SCHEMAS),
        renumber=True,
    )
    responses = remap_air_station_ids(
        read_landed_table(spark, responses_dir, "air_payloads"), out_dir
    )
    responses = append_new_rows(responses, out_dir, "air_payloads", ["payload_id"])

    id_mapping = (
        read_assigned_ids(spark, out_dir)
        .filter("network = 'air'")
        .select("id", "saved_id")
    )
    station_columns = ["id", "network", "point_id", "municipality"]
    station_lookup = materialize(
        id_mapping.join(stations.select(*station_columns), "id", "left").select(
            "saved_id", *station_columns
        )
    )
    stored_readings = read_landed_table(spark, out_dir, READINGS)
    referenced_ids = (
        stored_readings.select("id").union(responses.select("id")).distinct()
    )
    unmatched_ids = station_lookup.filter("network IS NULL").join(
        referenced_ids, "id", "left_semi"
    )
    report(
        unmatched_ids.select("saved_id", "id"), out_dir, "air_readings_without_station"
    )
    new_readings = reading_rows(
        get_latest_usable_responses(
            parse_air(pending(responses, stored_readings, REQUEST)), REQUEST
        )
    )
    return (
        union_by_name([stored_readings, new_readings])
        .withColumn("component", non_empty(col("component")))
        .join(broadcast_if_small(station_lookup), "id")
        .select(
            *station_lookup.columns, "component", "time", "value", "qualitycontrolled"
        )
    )
