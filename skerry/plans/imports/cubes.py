"""Import of statistics cube CSV files and of yearly population checkpoints from earlier downloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_overlap,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from skerry.functions.aggregates import has_conflicting_values
from skerry.functions.numbers import parse_code, parse_integer
from skerry.functions.text import percent_decode
from skerry.operators.execution import prevent_broadcast
from skerry.operators.reshape import conform_to_schema
from skerry.plans.statistics.population import POPULATION_CUBE
from skerry.session import cached, resolve_output_dir
from skerry.sources.csv_files import Headers, Layout, scan_csv, with_aliases
from skerry.sources.inventory import Folder
from skerry.sources.landing import read_landed_table
from skerry.sources.sinks import report
from skerry.sources.tables import SCHEMAS, read_table

CELL_KEYS = [
    "table_id",
    "segment",
    "region",
    "alder",
    "husholdtype",
    "contentscode",
    "tid",
]
# Header aliases for each target column: the provider's name first, then those used by older population checkpoints.
CUBE_HEADERS = {
    "segment": ["Segment"],
    "region": ["Region"],
    "alder": ["Alder", "age"],
    "husholdtype": ["HusholdType"],
    "contentscode": ["ContentsCode"],
    "tid": ["Tid", "year"],
    "value": ["population"],
}
POPULATION_HEADERS = {
    **{name: CUBE_HEADERS[name] for name in ("region", "alder", "contentscode", "tid")},
    "value": [POPULATION_CUBE, *CUBE_HEADERS["value"]],
}


def _top_level_dir() -> Column:
    return regexp_extract("file", r"\A([^/]*)/", 1)


def _append_new_cells(records: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicate cells, append those not yet in ``cube_cells``, and return the table.

    On conflict the existing value is kept; for a new cell, the last file by name wins. Every incoming record for a
    conflicting cell is reported.
    """
    spark = records.sparkSession
    incoming = conform_to_schema(
        records, f"{SCHEMAS['cube_cells']}, file STRING"
    ).fillna("", CELL_KEYS)
    cells = incoming.groupBy(*CELL_KEYS).agg(
        F.max(struct("file", "value")).alias("last"),
        has_conflicting_values("value").alias("differ"),
    )
    existing = read_landed_table(spark, out_dir, "cube_cells").select(
        *CELL_KEYS, struct("value").alias("landed")
    )
    resolved_value = when(col("landed").isNull(), col("last.value")).otherwise(
        col("landed.value")
    )
    with cached(cells.join(prevent_broadcast(existing), CELL_KEYS, "left")) as cells:
        conflicts = cells.filter(
            col("differ") | ~resolved_value.eqNullSafe(col("last.value"))
        ).select(*CELL_KEYS, resolved_value.alias("kept"))
        report(incoming.join(conflicts, CELL_KEYS), out_dir, "conflicting_cells")
        new_cells = cells.filter(col("landed").isNull()).select(
            *CELL_KEYS, "last.value"
        )
        new_cells.write.parquet(f"{out_dir}/cube_cells.parquet", mode="append")
    return read_table(spark, out_dir, "cube_cells")


def import_cubes(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    *,
    headers: Headers = CUBE_HEADERS,
) -> DataFrame:
    """Append deduplicated cells from statistics cube CSV files to ``cube_cells``, and return that table.

    The source has one directory per cube, named after the value column in its files. A file with no period or value
    column fails the job. Lines that do not match their header are quarantined.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    folder = Folder(spark, source_dir)
    headers = with_aliases(CUBE_HEADERS, headers)
    cube_names = sorted(
        name for (name,) in folder.files().select(_top_level_dir()).distinct().collect()
    )
    layout = Layout.of_texts(
        {**headers, "value": [*filter(None, cube_names), *headers["value"]]},
        required=["tid", "value"],
    )
    with scan_csv(folder, layout) as scan:
        scan.require_headers()
        has_value_header = arrays_overlap(
            "header", array_append(lit(list(headers["value"])), _top_level_dir())
        )
        if misplaced := scan.files.filter(
            col("fault").isNull() & ((_top_level_dir() == "") | ~has_value_header)
        ).first():
            raise ValueError(f"{misplaced.file} does not lie in the folder of its cube")
        scan.set_aside(out_dir, "cube_files")
        return _append_new_cells(
            scan.records.withColumn("table_id", _top_level_dir()), out_dir
        )


def import_population_checkpoints(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    *,
    headers: Headers = POPULATION_HEADERS,
) -> DataFrame:
    """Append population CSV checkpoints to ``cube_cells``, and return its population cells with typed numeric columns.

    A file's segment comes from its top-level directory, ``<name>`` or ``segment=<name>``. Codes are kept as strings,
    and cells are deduplicated across files. A file with no year or population column fails the job. Lines that do not
    match their header, or lack a region or a four-digit year, are reported.
    """

    def is_valid_cell() -> Column:
        return col("region").isNotNull() & parse_code(col("tid"), 4).isNotNull()

    out_dir = resolve_output_dir(spark, out_dir)
    layout = Layout.of_texts(
        with_aliases(POPULATION_HEADERS, headers),
        required=["tid", "value"],
        condition=is_valid_cell,
    )
    segment = regexp_replace(
        percent_decode(_top_level_dir()),
        r"\Asegment=(?:__HIVE_DEFAULT_PARTITION__\z)?",
        "",
    )
    with scan_csv(Folder(spark, source_dir), layout) as scan:
        scan.require_headers()
        report(scan.faulty_files(), out_dir, "unreadable_checkpoints")
        report(scan.misfits, out_dir, "broken_checkpoints")
        cells = scan.records.withColumns(
            {"table_id": lit(POPULATION_CUBE), "segment": segment}
        )
        stored_cells = _append_new_cells(cells, out_dir)
    return stored_cells.filter(col("table_id") == POPULATION_CUBE).select(
        "segment",
        "region",
        "alder",
        "contentscode",
        parse_code(col("tid"), 4).alias("year"),
        parse_integer(col("value")).alias("population"),
    )
