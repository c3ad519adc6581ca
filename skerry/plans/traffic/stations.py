"""Build the table of traffic counting points and refresh it while keeping ids stable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, struct, when

from skerry.functions.instants import parse_instant
from skerry.operators.numbering import add_row_numbers
from skerry.operators.versions import get_latest_rows
from skerry.session import resolve_output_dir
from skerry.sources.incremental import PartitionedTable
from skerry.sources.lookups import parse_listing_pages
from skerry.sources.sinks import load_csv, save_csv
from skerry.sources.tables import read_table

LISTING_SCHEMA = """
    STRUCT<data: STRUCT<trafficRegistrationPoints: ARRAY<STRUCT<
        id: STRING,
        name: STRING,
        trafficRegistrationType: STRING,
        operationalStatus: STRING,
        registrationFrequency: STRING,
        dataTimeSpan: STRUCT<firstData: STRING, latestData: STRUCT<volumeByHour: STRING, volumeByDay: STRING>>,
        location: STRUCT<
            municipality: STRUCT<number: INT>,
            roadReference: STRUCT<shortForm: STRING>,
            coordinates: STRUCT<latLon: STRUCT<lat: DOUBLE, lon: DOUBLE>>>>>>>
"""
STATIONS_SCHEMA = """
    id BIGINT, point_id STRING, name STRING, municipality INT, road_ref STRING, lat DOUBLE, lon DOUBLE,
    firsttime TIMESTAMP, lasthour TIMESTAMP, lastday TIMESTAMP,
    bike BOOLEAN, periodic BOOLEAN, retired BOOLEAN, tempout BOOLEAN
"""
MERGED_SCHEMA = "id BIGINT, point_id STRING, name STRING, lat DOUBLE, lon DOUBLE, listed_id BIGINT, status STRING"
DETAIL_COLUMNS = ["name", "lat", "lon"]


def is_vehicle_counter() -> Column:
    """Return whether a saved station counts motor vehicles rather than bicycles or pollutants."""
    return col("kind") == "VEHICLE"


def parse_listed_points(pages: DataFrame) -> DataFrame:
    """Return one row per listed counting point; ``id`` is its zero-based position across all pages."""
    entries = parse_listing_pages(pages, "traffic", LISTING_SCHEMA).select(
        "page_id",
        posexplode("document.data.trafficRegistrationPoints").alias(
            "position", "point"
        ),
    )
    point = col("point")
    location = point["location"]
    time_span = point["dataTimeSpan"]
    columns = {
        "point_id": point["id"],
        "name": point["name"],
        "municipality": location["municipality"]["number"],
        "road_ref": location["roadReference"]["shortForm"],
        "lat": location["coordinates"]["latLon"]["lat"],
        "lon": location["coordinates"]["latLon"]["lon"],
        "firsttime": parse_instant(time_span["firstData"]),
        "lasthour": parse_instant(time_span["latestData"]["volumeByHour"]),
        "lastday": parse_instant(time_span["latestData"]["volumeByDay"]),
        "bike": point["trafficRegistrationType"].eqNullSafe("BICYCLE"),
        "periodic": point["registrationFrequency"].eqNullSafe("PERIODIC"),
        "retired": point["operationalStatus"].eqNullSafe("RETIRED"),
        "tempout": point["operationalStatus"].eqNullSafe("TEMPORARILY_OUT_OF_SERVICE"),
    }
    return add_row_numbers(
        entries.withColumns(columns).drop("point"), ["page_id", "position"], "id"
    ).select("id", *columns)


def merge_listing(existing: DataFrame, listing: DataFrame, next_id: int) -> DataFrame:
    """Upsert a listing into the existing stations, assigning ids to new points in listing order from ``next_id``."""
    valid_points = listing.filter(col("point_id").isNotNull()).select(
        col("id").alias("listed_id"), "point_id", *DETAIL_COLUMNS
    )
    latest = get_latest_rows(valid_points, ["point_id"], "listed_id")
    new_points = latest.join(
        existing.select("point_id").distinct(), "point_id", "left_anti"
    )
    inserted = add_row_numbers(
        new_points, ["listed_id"], "id", start=next_id
    ).withColumn("status", lit("new"))

    before = struct(*DETAIL_COLUMNS)
    after = col("after")
    status = (
        when(after.isNull(), "unlisted")
        .when(after == before, "same")
        .otherwise("changed")
    )
    updated = (
        existing.join(
            latest.select("point_id", "listed_id", before.alias("after")),
            "point_id",
            "left",
        )
        .select(
            "id",
            "point_id",
            coalesce(after, before).alias("details"),
            "listed_id",
            status.alias("status"),
        )
        .select("id", "point_id", "details.*", "listed_id", "status")
    )
    return updated.unionByName(inserted)


def load_traffic_stations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the station table that ``traffic_stations`` wrote to an output directory."""
    return load_csv(spark, out_dir, "traffic_stations", STATIONS_SCHEMA)


def traffic_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the table of counting points, flattened from the nested listing and numbered in response order."""
    points = parse_listed_points(read_table(spark, data_dir, "registry_pages"))
    return save_csv(points, resolve_output_dir(spark, out_dir), "traffic_stations")


def station_refresh_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest listing into the saved traffic stations, keeping ids stable so that stored hours still join.

    If the output directory already contains a merged table, the listing is merged into that table instead.
    """
    table_path = f"{resolve_output_dir(spark, out_dir)}/merged_stations"
    table = PartitionedTable(spark, table_path, MERGED_SCHEMA, lit("traffic"), "id")
    stations = read_table(spark, data_dir, "stations")
    existing = (
        table.read()
        if table.partitions()
        else stations.filter(col("network") == "traffic")
    )
    (next_id,) = (
        stations.select("id")
        .union(existing.select("id"))
        .agg(coalesce(F.max("id") + 1, lit(0)))
        .first()
    )
    listing = parse_listed_points(read_table(spark, data_dir, "registry_pages"))
    table.replace(
        merge_listing(
            existing.select("id", "point_id", *DETAIL_COLUMNS), listing, next_id
        )
    )
    return table.read()
