"""Export the full traffic history to two CSV outputs: historical downloads first, then newly landed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skerry.functions.instants import format_local_timestamp
from skerry.operators.reshape import union_by_name
from skerry.plans.traffic.lengths import parse_and_quarantine_lines
from skerry.plans.traffic.loads import (
    BY_LENGTH,
    LEDGER,
    TOTALS,
    load_responses,
    open_store,
)
from skerry.session import materialize, resolve_output_dir
from skerry.sources.incremental import AppendTables
from skerry.sources.sinks import CSV_DIALECT
from skerry.sources.tables import read_payloads, read_table


def _append_new_lines(store: AppendTables, sources: dict[str, DataFrame]) -> None:
    """Append to each table the source lines above its ``line_no`` high-water mark."""
    offsets = dict(
        store.read(LEDGER)
        .filter("source IS NOT NULL")
        .groupBy("source")
        .max("line_no")
        .collect()
    )
    new_rows = sources | {
        name: sources[name].filter(col("line_no") > offset)
        for name, offset in offsets.items()
    }
    lines = union_by_name(
        df.select(lit(name).alias("source"), "line_no") for name, df in new_rows.items()
    )
    store.append(
        {
            LEDGER: materialize(
                lines.groupBy("source").agg(F.max("line_no").alias("line_no"))
            ),
            **new_rows,
        }
    )


def traffic_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new rows to ``aggvol.csv`` and ``lengthvol.csv`` with local timestamps, and read both back.

    Each output is a directory of CSV files with headers. Existing files are never rewritten, and an interrupted run
    neither loses nor duplicates rows.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    job_name = "traffic_csv_export"
    tables = [TOTALS, BY_LENGTH]
    history = {
        TOTALS.name: read_table(spark, data_dir, "traffic_hours"),
        BY_LENGTH.name: parse_and_quarantine_lines(
            read_table(spark, data_dir, "length_lines"), out_dir
        ),
    }
    _append_new_lines(open_store(spark, tables, out_dir, job_name), history)
    store = load_responses(
        read_payloads(spark, data_dir, "traffic"), tables, out_dir, job_name
    )
    outputs = []
    for table in tables:
        path = f"{out_dir}/{table.name}.csv"
        store.export_csv(
            table.name, path, {"time": format_local_timestamp(col("time"))}
        )
        reader = spark.read.schema(table.schema.replace("TIMESTAMP", "STRING")).options(
            **CSV_DIALECT, multiLine=True
        )
        outputs.append(reader.csv(path).withColumn("target", lit(table.name)))
    return union_by_name(outputs).select(
        "target", "id", "time", "length", "volume", "coverage"
    )
