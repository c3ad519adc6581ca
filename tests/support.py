"""Shared test helpers: sample tables, DuckDB queries and order-independent result comparison."""

import csv
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import DEFAULT, patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skerry.sources import incremental
from skerry.sources.tables import SCHEMAS


def _arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, record, strict=True)) for record in records],
        pa_schema,
    )


class LandingZone:
    """An input directory where each call to ``add`` appends one Parquet file to a table."""

    def __init__(self, root_dir: Path):
        self.dir = str(root_dir)
        for name in SCHEMAS:
            (root_dir / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, records: Iterable[tuple] | pa.Table) -> None:
        if not isinstance(records, pa.Table):
            records = _arrow_table(SCHEMAS[name], records)
        table_dir = Path(self.dir, f"{name}.parquet")
        pq.write_table(
            records, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        )


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at_commit(number: int = 1) -> Iterator[None]:
    """Simulate a crash after the enclosed job writes its files, just before its nth commit."""
    original_touch = incremental.touch
    call_counter = count(1)

    def touch_or_fail(spark, path):
        if next(call_counter) == number:
            raise Stopped("Stopped before the commit")
        original_touch(spark, path)

    with patch.object(incremental, "touch", touch_or_fail), pytest.raises(
        Exception, match="Stopped before the commit"
    ):
        yield


@contextmanager
def stopped_at_move(number: int) -> Iterator[None]:
    """Simulate a crash after the enclosed job commits, just before its nth file or directory move."""
    side_effects = [DEFAULT] * (number - 1) + [Stopped("Stopped between two moves")]
    with patch.object(
        incremental, "move", wraps=incremental.move, side_effect=side_effects
    ), pytest.raises(Stopped):
        yield


def make_bytes_read_counter(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports how many bytes a local session has read from files since this call."""

    def get_total_bytes_read() -> int:
        fs_statistics = (
            spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )
        return sum(stats.getBytesRead() for stats in fs_statistics)

    baseline = get_total_bytes_read()
    return lambda: get_total_bytes_read() - baseline


@contextmanager
def stage_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run by the enclosed jobs."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_counts += [
        info.numTasks
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]


def collect_shuffle_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute the query and return ``metric`` for each Exchange node, including those in cached plans."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()

    def visit(node) -> Iterator[int]:
        name = node.nodeName()
        if name == "Exchange":
            yield node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif name.endswith("QueryStage"):
            children = [node.plan()]
        elif name == "InMemoryTableScan":
            children = [node.relation().cachedPlan()]
        else:
            children = [node.children().apply(n) for n in range(node.children().size())]
        for child in children:
            yield from visit(child)

    return list(visit(execution.executedPlan()))


def read_data_files(root_dir: str) -> dict[str, bytes]:
    """Return file contents by relative path, skipping files and directories that start with ``.`` or ``_``."""
    paths = (
        path.relative_to(root_dir)
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    )
    return {
        str(path): Path(root_dir, path).read_bytes()
        for path in paths
        if not re.search(r"(^|/)[._]", str(path))
    }


def read_csv_rows(csv_dir: str) -> list[dict[str, str]]:
    """Read CSV part files with the standard library parser, in file name order."""
    records = []
    for path in sorted(Path(csv_dir).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_report(out_dir: str, name: str, *columns: str) -> list[tuple]:
    """Return the selected columns of a report as sorted tuples of strings."""
    return sorted(
        tuple(record[column] for column in columns)
        for record in read_csv_rows(f"{out_dir}/reports/{name}.csv")
    )


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(_arrow_table(schema, records))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    values: list,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = table(spark, f"n INT, value {data_type}", enumerate(values))
    return [
        result for _, result in rows(input_df.select("n", function(input_df["value"])))
    ]


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(iso_string: str, hours: float = 0) -> datetime:
    """Parse an ISO date or timestamp as UTC and add ``hours``."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC) + timedelta(
        hours=hours
    )


def sort_nulls_first(records) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    selected_df = df.select(*columns) if columns else df
    return sort_nulls_first(
        tuple(record.values()) for record in selected_df.toArrow().to_pylist()
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landing tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = (
                [str(file) for file in Path(path).glob("*.parquet")]
                if os.path.isdir(path)
                else [path]
            )
            if files:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet({files})"
                )
        return pa.table(connection.sql(statement))


def _normalize_table(arrow_table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive microseconds and sort by all columns, floating-point columns last."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in arrow_table.schema
    ]
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual_pa = _normalize_table(actual.toArrow())
    expected_pa = _normalize_table(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert (
        actual_pa.schema == expected_pa.schema
    ), f"{actual_pa.schema}\n!=\n{expected_pa.schema}"
    assert (
        actual_pa.num_rows == expected_pa.num_rows
    ), f"{actual_pa.num_rows} rows instead of {expected_pa.num_rows}"
    for name in actual_pa.column_names:
        if pa.types.is_floating(actual_pa[name].type):
            assert (
                actual_pa[name].is_null().equals(expected_pa[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_pa[name].to_numpy(),
                expected_pa[name].to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_pa[name].equals(expected_pa[name]), f"values differ in {name}"
