"""Ingest downloaded files into the schemas of the landed tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from skerry.functions.instants import parse_instant, utc_date
from skerry.functions.numbers import parse_integer, parse_number
from skerry.operators.execution import evaluate_once
from skerry.operators.manifest import pending
from skerry.operators.numbering import number_lines
from skerry.operators.reshape import conform_to_schema, empty_table
from skerry.session import resolve_output_dir
from skerry.sources.files import exists, glob
from skerry.sources.incremental import StagingArea
from skerry.sources.sinks import save_table
from skerry.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

CHANGE_COLUMNS = {
    "oldCode": "old_code",
    "oldName": "old_name",
    "newCode": "new_code",
    "newName": "new_name",
    "changeOccurred": "change_occurred",
}


def read_landed_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landed table, or return an empty DataFrame if it does not exist yet."""
    existing_paths = glob(spark, f"{data_dir}/{table_name}.parquet")
    return (
        read_table(spark, data_dir, table_name)
        if existing_paths
        else empty_table(spark, SCHEMAS[table_name])
    )


def append_new_rows(
    df: DataFrame, data_dir: str, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Append rows with new keys to a landed table and return it. A rerun adds only what an interrupted run missed."""
    spark = df.sparkSession
    path = f"{data_dir}/{table_name}.parquet"
    new_df = (
        pending(df, read_table(spark, data_dir, table_name), keys)
        if glob(spark, path)
        else df
    )
    conform_to_schema(new_df, SCHEMAS[table_name]).write.parquet(path, mode="append")
    return read_table(spark, data_dir, table_name)


@dataclass(frozen=True)
class LandedTables:
    """Plain ``<name>.parquet`` tables in a data directory, with all-or-nothing appends across all tables.

    An import stores its ledger in one of these tables, so the ledger always matches the contents of the others.
    """

    spark: SparkSession
    folder: str
    schemas: Mapping[str, str]

    @property
    def _staging(self) -> StagingArea:
        return StagingArea(self.spark, self.folder, "{*,*/*}.parquet/part-*")

    def exist(self) -> bool:
        """Check whether all tables have been created."""
        return all(
            exists(self.spark, f"{self.folder}/{table_name}.parquet")
            for table_name in self.schemas
        )

    def read(self, table_name: str) -> DataFrame:
        """Complete any interrupted commit, then read one table. The result is empty before the first append."""
        self._staging.finish()
        path = f"{self.folder}/{table_name}.parquet"
        schema = self.schemas[table_name]
        if not exists(self.spark, path):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to every table without modifying existing files."""
        with self._staging.write() as path:
            for table_name, schema in self.schemas.items():
                conform_to_schema(tables[table_name], schema).write.parquet(
                    f"{path}/{table_name}.parquet"
                )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read whole files into the ``lookup_docs`` schema, naming each document after its file without the extension."""
    doc_name = regexp_replace("_metadata.file_name", r"\.[^.]*\z", "")
    return spark.read.text(path, wholetext=True).select(
        doc_name.alias("doc_name"), col("value").alias("body")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an append-only text file into the ``length_lines`` schema."""
    return number_lines(spark.read.text(path), "line_no").withColumnRenamed(
        "value", "line"
    )


def read_hourly_totals(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """An appended file of ``id,time,volume,coverage`` as ``traffic_hours``.

    Every other line, such as a header or a torn or glued one, is counted and quarantined in the output folder.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    fields = col("fields")
    lines_df = evaluate_once(read_lines(spark, path), "fields", split("line", ","))
    lines_df = lines_df.withColumn(
        "id", when(size(fields) == 4, parse_integer(fields[0]))
    )
    quarantined_df = save_table(
        lines_df.filter("id IS NULL").select("line_no", "line"),
        out_dir,
        "quarantine/traffic_lines",
    )
    if quarantined_count := quarantined_df.count():
        log.warning(
            "%d lines of %s are not hours; see %s/quarantine",
            quarantined_count,
            path,
            out_dir,
        )
    return lines_df.filter("id IS NOT NULL").select(
        "line_no",
        "id",
        parse_instant(get(fields, 1)).alias("time"),
        parse_integer(get(fields, 2)).alias("volume"),
        parse_number(get(fields, 3)).alias("coverage"),
    )


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the provider's municipality change CSV as ``code_changes``. Codes stay strings to keep leading zeros."""
    changes_df = number_lines(spark.read.csv(path, header=True, escape='"'), "seq")
    return changes_df.select(
        "seq", *[col(header).alias(name) for header, name in CHANGE_COLUMNS.items()]
    )


def wide_to_unit_frames(wide_df: DataFrame, frame_id: Column) -> DataFrame:
    """Reshape a table of ``country``, ``datetime`` and one column per unit (e.g. ``Hydro | G1``) to ``unit_frames``."""
    labels = [name for name in wide_df.columns if name not in ("country", "datetime")]
    cells = array(
        *[col(f"`{label.replace('`', '``')}`").cast("string") for label in labels]
    )
    return (
        wide_df.groupBy("country", utc_date("datetime").alias("day"))
        .agg(collect_list(struct("datetime", cells.alias("cells"))).alias("hours"))
        .select(
            frame_id.cast("bigint").alias("frame_id"),
            "country",
            "day",
            lit([[label] for label in labels]).alias("labels"),
            "hours",
        )
    )
