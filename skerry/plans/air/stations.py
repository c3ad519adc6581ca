"""Air-quality stations and the station-years pending download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, lit, make_date

from skerry.functions.instants import parse_instant, utc_year
from skerry.functions.numbers import integers
from skerry.functions.periods import year_start
from skerry.session import resolve_output_dir
from skerry.sources.air import REQUEST
from skerry.sources.lookups import parse_listing_pages
from skerry.sources.sinks import report, save_csv, save_table
from skerry.sources.tables import read_table

# The provider's station schema; the last two field names are misspelled in its responses.
LISTING_SCHEMA = """
    ARRAY<STRUCT<
        id: BIGINT, zone: STRING, municipality: STRING, area: STRING, station: STRING, eoi: STRING, type: STRING,
        latitude: DOUBLE, longitude: DOUBLE, owner: STRING, status: STRING, description: STRING, components: STRING,
        firstMeasurment: STRING, lastMeasurment: STRING>>
"""
LISTING_TIME_FIELDS = {
    "first_measurement": "firstMeasurment",
    "last_measurement": "lastMeasurment",
}


def parse_station_listing(pages: DataFrame) -> DataFrame:
    """Parse listing pages into one row per station, with its first and last measurement times as timestamps."""
    stations = parse_listing_pages(pages, "air", LISTING_SCHEMA).select(
        inline("document")
    )
    timestamp_cols = {
        name: parse_instant(col(field)) for name, field in LISTING_TIME_FIELDS.items()
    }
    return stations.withColumns(timestamp_cols).drop(*LISTING_TIME_FIELDS.values())


def air_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed table of air-quality stations."""
    stations = parse_station_listing(read_table(spark, data_dir, "registry_pages"))
    return save_csv(stations, resolve_output_dir(spark, out_dir), "air_stations")


def air_pending_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every active station-year that has no checkpoint yet, and report stations without a valid date range."""
    out_dir = resolve_output_dir(spark, out_dir)
    stations = read_table(spark, data_dir, "stations").filter(col("network") == "air")
    active_years = integers(
        utc_year(parse_instant(col("firsttime"))),
        utc_year(parse_instant(col("lasttime"))),
    )
    undated_stations = stations.filter(active_years.isNull()).select(
        "id", "name", "firsttime", "lasttime"
    )
    report(undated_stations, out_dir, "air_stations_undated")
    pending_requests = (
        stations.select(
            "id", col("name").alias("station"), explode(active_years).alias("year")
        )
        .join(
            read_table(spark, data_dir, "air_hours").select(*REQUEST).distinct(),
            REQUEST,
            "left_anti",
        )
        .select(
            "id",
            "station",
            "year",
            year_start(col("year")).alias("from_date"),
            make_date("year", lit(12), lit(31)).alias("to_date"),
        )
    )
    return save_table(pending_requests, out_dir, "air_pending_years")
