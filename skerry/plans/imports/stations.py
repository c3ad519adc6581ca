"""Import of the saved traffic and air station files into a single table with unique ids."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    lpad,
    max_by,
    regexp_extract,
    struct,
    when,
)

from skerry.functions.instants import parse_instant
from skerry.functions.numbers import parse_integer, parse_number
from skerry.operators.reshape import conform_to_schema, union_by_name
from skerry.operators.versions import get_latest_rows
from skerry.plans.imports.station_ids import SAVED_ID_KEY, assign_ids, has_assigned_ids
from skerry.plans.statistics.codes import (
    parse_code_snapshots,
    select_snapshot_documents,
)
from skerry.session import materialize, resolve_output_dir
from skerry.sources.csv_files import CsvScan, Headers, Layout, scan_csv, with_aliases
from skerry.sources.inventory import Folder
from skerry.sources.landing import read_landed_table
from skerry.sources.sinks import report, save_table
from skerry.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

TRAFFIC_FILE = "traffic_stations.csv"
AIR_FILE = "air_stations.csv"
# Header aliases for the two files, covering the names used by the provider and by the station jobs.
TRAFFIC_HEADERS = {
    "saved_id": ["id"],
    "point_id": ["point_id", "code"],
    "name": ["name"],
    "municipality": ["municipality"],
    "lat": ["lat"],
    "lon": ["lon"],
    "firsttime": ["firsttime"],
    "lasttime": ["lasthour"],
    "bike": ["bike"],
}
AIR_HEADERS = {
    "saved_id": ["id"],
    "point_id": ["eoi"],
    "name": ["station"],
    "kind": ["type"],
    "place": ["municipality"],
    "lat": ["latitude"],
    "lon": ["longitude"],
    "firsttime": ["firstMeasurment", "first_measurement"],
    "lasttime": ["lastMeasurment", "last_measurement"],
}


def _with_municipality(air_stations: DataFrame, lookup_docs: DataFrame) -> DataFrame:
    """Add ``municipality``: the lowest code for each ``place`` name in the latest code list that contains the name."""
    code_snapshots = parse_code_snapshots(
        select_snapshot_documents(lookup_docs)
    ).filter(col("code").between(0, 9999))
    latest_code = max_by("code", struct("date", -col("code")))
    code_lookup = code_snapshots.groupBy(col("name").alias("place")).agg(
        format_string("%04d", latest_code).alias("municipality")
    )
    return air_stations.join(code_lookup, "place", "left")


def _parse_saved_id() -> Column:
    return parse_integer(col("saved_id"))


def _build_layout(defaults: Headers, aliases: Headers) -> Layout:
    headers = with_aliases(defaults, aliases)
    return Layout.of_texts(
        headers, required=["saved_id"], condition=lambda: _parse_saved_id().isNotNull()
    )


def _validate_files(scans: dict[str, CsvScan], source_dir: str, out_dir: str) -> None:
    """Report missing columns and quarantine malformed lines. Raise ``FileNotFoundError`` if no station file exists."""
    files = union_by_name(
        scan.files.withColumn("network", lit(network))
        for network, scan in scans.items()
    )
    if files.isEmpty():
        raise FileNotFoundError(f"There is no station file in {source_dir}")
    for network, scan in scans.items():
        scan.require_headers()
        scan.set_aside(out_dir, f"{network}_stations")
    missing_columns = files.filter("fault IS NULL").select(
        "network", "file", explode("absent").alias("column")
    )
    report(missing_columns, out_dir, "absent_station_columns")
    for network, column in sorted(
        missing_columns.select("network", "column").distinct().collect()
    ):
        header_names = " or ".join(scans[network].layout.spellings(column))
        log.warning(
            "The %s stations have no header %s, so their %s is empty",
            network,
            header_names,
            column,
        )


def _parse_stations(
    traffic_stations: DataFrame, air_stations: DataFrame, lookup_docs: DataFrame
) -> DataFrame:
    municipality_code = regexp_extract("municipality", r"\A(\d{1,4})(?:\.0)?\z", 1)
    traffic_stations = traffic_stations.withColumns(
        {
            "network": lit("traffic"),
            "kind": when(col("bike").try_cast("boolean"), "BICYCLE").otherwise(
                "VEHICLE"
            ),
            "municipality": when(
                municipality_code != "", lpad(municipality_code, 4, "0")
            ),
        }
    )
    air_stations = _with_municipality(air_stations, lookup_docs).withColumn(
        "network", lit("air")
    )
    coordinates = {name: parse_number(col(name)) for name in ("lat", "lon")}
    return (
        union_by_name([traffic_stations, air_stations])
        .withColumns({**coordinates, "saved_id": _parse_saved_id()})
        .drop("file")
    )


def import_stations(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    *,
    traffic_file: str = TRAFFIC_FILE,
    air_file: str = AIR_FILE,
    traffic_headers: Headers = TRAFFIC_HEADERS,
    air_headers: Headers = AIR_HEADERS,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Write ``stations`` from the CSV files of both networks, and return it with source ids and parsed timestamps.

    Air station municipality names are resolved to codes using the code lists in ``lookup_docs``, read from the output
    directory by default. Air stations with no matching code are reported, as are missing columns and duplicate ids.

    Air stations are assigned new ids, which are stored in ``station_ids`` and applied to readings and responses by
    later imports. Stations must therefore be imported first: a directory that already holds readings under their
    source ids is rejected.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    air_tables = (
        read_landed_table(spark, out_dir, name)
        for name in ("air_hours", "air_payloads")
    )
    if not has_assigned_ids(spark, out_dir) and not all(
        table.isEmpty() for table in air_tables
    ):
        raise ValueError(
            f"{out_dir} holds air readings under their saved ids; take them over with import_air_archive"
        )
    with (
        scan_csv(
            Folder(spark, f"{source_dir}/{traffic_file}"),
            _build_layout(TRAFFIC_HEADERS, traffic_headers),
        ) as traffic_scan,
        scan_csv(
            Folder(spark, f"{source_dir}/{air_file}"),
            _build_layout(AIR_HEADERS, air_headers),
        ) as air_scan,
    ):
        _validate_files({"traffic": traffic_scan, "air": air_scan}, source_dir, out_dir)
        lookup_docs = read_landed_table(spark, lookup_dir or out_dir, "lookup_docs")
        records = materialize(
            _parse_stations(traffic_scan.records, air_scan.records, lookup_docs)
        )
    report(
        records.groupBy(*SAVED_ID_KEY).count().filter(col("count") > 1),
        out_dir,
        "repeated_station_ids",
    )

    deduplicated = get_latest_rows(records, SAVED_ID_KEY, *records.columns)
    stations = materialize(
        deduplicated.join(assign_ids(records, out_dir), SAVED_ID_KEY)
    )
    save_table(conform_to_schema(stations, SCHEMAS["stations"]), out_dir, "stations")
    unmatched_stations = stations.filter("network = 'air' AND municipality IS NULL")
    report(
        unmatched_stations.select("id", "saved_id", "name", "place"),
        out_dir,
        "air_stations_without_municipality",
    )
    timestamp_columns = [
        parse_instant(col(name)).alias(name) for name in ("firsttime", "lasttime")
    ]
    return stations.select(
        *SAVED_ID_KEY,
        "id",
        "point_id",
        "name",
        "kind",
        "municipality",
        "lat",
        "lon",
        *timestamp_columns,
    )
