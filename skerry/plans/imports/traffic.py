"""Incremental ingestion of the two append-only download files into the hourly traffic tables."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from skerry.functions.instants import parse_instant
from skerry.functions.numbers import parse_integer
from skerry.functions.text import non_empty
from skerry.operators.execution import evaluate_once
from skerry.operators.reshape import conform_to_schema, union_by_name
from skerry.operators.versions import get_latest_rows
from skerry.plans.traffic.lengths import parse_lines
from skerry.plans.traffic.loads import BY_LENGTH, TOTALS
from skerry.session import cached, materialize, resolve_output_dir
from skerry.sources.growing import CHECK_COLUMNS, PROGRESS_SCHEMA, new_lines
from skerry.sources.inventory import Folder
from skerry.sources.landing import LandedTables
from skerry.sources.tables import SCHEMAS

MISFITS = "quarantine/traffic_file_lines"
LEDGER = "imported/traffic_files"
LINEAGE_COLUMNS = ["position", "import_no"]
LINEAGE_SCHEMA = "position BIGINT, import_no INT"
SYNCED_SCHEMAS = {
    "traffic_hours": f"{SCHEMAS['traffic_hours']}, {LINEAGE_SCHEMA}",
    "length_lines": f"{SCHEMAS['length_lines']}, {LINEAGE_SCHEMA}",
    MISFITS: f"target STRING, file STRING, {LINEAGE_SCHEMA}, line STRING",
    LEDGER: f"target STRING, import_no INT, line_shift BIGINT, {PROGRESS_SCHEMA}",
}


def parse_total_lines(lines: DataFrame, *more: str) -> DataFrame:
    """Every line of ``id,time,volume,coverage`` with its typed fields; ``good`` if it has an id and no junk."""
    fields = col("fields")
    parsers = {
        "id": parse_integer,
        "time": parse_instant,
        "volume": parse_integer,
        "coverage": lambda text: non_empty(text).try_cast("double"),
    }
    parsed = evaluate_once(lines, "fields", split("line", ","))
    parsed = parsed.withColumns(
        {name: parse(get(fields, i)) for i, (name, parse) in enumerate(parsers.items())}
    )
    has_parse_error = greatest(
        *((get(fields, i) != "") & isnull(name) for i, name in enumerate(parsers))
    )
    is_valid = (size(fields) == len(parsers)) & col("id").isNotNull() & ~has_parse_error
    return parsed.select("line_no", *parsers, "line", is_valid.alias("good"), *more)


class _ImportTarget(NamedTuple):
    name: str
    table: str
    parse: Callable[..., DataFrame]


TARGETS = (
    _ImportTarget(TOTALS.name, "traffic_hours", parse_total_lines),
    _ImportTarget(BY_LENGTH.name, "length_lines", parse_lines),
)


def _get_line_offset(
    tables: LandedTables, ledger: DataFrame, target: _ImportTarget
) -> int:
    """Return the offset that maps a position to a ``line_no`` above those of rows stored before the first import."""
    ledger_entry = ledger.first()
    return (
        ledger_entry.line_shift
        if ledger_entry
        else max(tables.read(target.table).agg(F.max("line_no")).first()[0] or 0, 0)
    )


def _parse_numbered_lines(
    target: _ImportTarget, shift: int, lines: DataFrame
) -> DataFrame:
    """Parse lines into the target table's columns. Only invalid lines get a ``misfit`` struct, used for quarantine."""
    parsed = target.parse(
        lines.withColumn("line_no", col("position") + shift),
        "file",
        "position",
        *CHECK_COLUMNS,
    )
    table_columns = StructType.fromDDL(SCHEMAS[target.table]).names
    quarantine_record = when(~col("good"), struct("file", "line"))
    return parsed.select(
        *table_columns,
        "position",
        *CHECK_COLUMNS,
        "good",
        quarantine_record.alias("misfit"),
    )


def sync_traffic_files(
    spark: SparkSession, totals_path: str, lengths_path: str, out_dir: str | None = None
) -> DataFrame:
    """Append new lines from the two hourly files to ``traffic_hours`` and ``length_lines``; return all imported rows.

    Each path is a file or a directory of numbered part files. Every line is processed exactly once: it is either stored
    with its position and import number, or quarantined. An incomplete last line is deferred to a later run. Both tables
    are committed together. If a file has been truncated, or has grown but no longer matches the lines already imported,
    the job fails before anything is written.
    """
    tables = LandedTables(spark, resolve_output_dir(spark, out_dir), SYNCED_SCHEMAS)
    ledger = materialize(
        get_latest_rows(tables.read(LEDGER), ["target", "file"], "import_no")
    )
    import_no = (ledger.agg(F.max("import_no")).first()[0] or 0) + 1
    with ExitStack() as stack:
        lines_by_table, progress = {}, []
        for target, path in zip(TARGETS, (totals_path, lengths_path), strict=True):
            target_ledger = ledger.filter(col("target") == target.name)
            line_offset = _get_line_offset(tables, target_ledger, target)
            increment = stack.enter_context(
                new_lines(
                    Folder(spark, path),
                    target_ledger,
                    partial(_parse_numbered_lines, target, line_offset),
                )
            )
            metadata_columns = {
                "target": lit(target.name),
                "import_no": lit(import_no),
                "line_shift": lit(line_offset),
            }
            lines_by_table[target.table] = increment.lines.withColumns(metadata_columns)
            progress.append(increment.progress.withColumns(metadata_columns))
        if not (union_by_name(progress).isEmpty() and tables.exist()):
            valid_by_table = {
                table: df.filter("good") for table, df in lines_by_table.items()
            }
            invalid_lines = union_by_name(
                df.filter("NOT good").select("target", *LINEAGE_COLUMNS, "misfit.*")
                for df in lines_by_table.values()
            )
            tables.append(
                {
                    **valid_by_table,
                    MISFITS: invalid_lines,
                    LEDGER: union_by_name(progress),
                }
            )

    totals = tables.read("traffic_hours").withColumn("target", lit(TOTALS.name))
    lengths = parse_lines(tables.read("length_lines"), *LINEAGE_COLUMNS).withColumn(
        "target", lit(BY_LENGTH.name)
    )
    imported_rows = union_by_name([totals, lengths]).filter("position IS NOT NULL")
    return conform_to_schema(
        imported_rows, f"target STRING, {LINEAGE_SCHEMA}, {BY_LENGTH.schema}"
    )
