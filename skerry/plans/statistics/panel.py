"""Entry point for the end-to-end municipal pipeline."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators.reshape import literal_table
from skerry.plans.statistics.codes import (
    ANCHOR_DATE,
    CONTINUITY_EDITS,
    ChangeLogEdits,
    anchor_crosswalks,
    centrality_2020,
    code_snapshots,
    save_unedited_log,
)
from skerry.plans.statistics.income import publish_income
from skerry.plans.statistics.population import (
    FIRST_YEAR,
    LAST_YEAR,
    load_or_build_checkpoints,
    publish_population,
)
from skerry.session import meanwhile, resolve_output_dir
from skerry.sources.sinks import report, row_counts
from skerry.sources.tables import read_table


def municipal_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    anchor: date = ANCHOR_DATE,
    edits: ChangeLogEdits = CONTINUITY_EDITS,
) -> DataFrame:
    """Write centrality, population, income and the audit tables, and return a panel joined on year and municipality.

    Independent tasks run concurrently. Population and income are recoded with crosswalks built once from the same
    edited change log. A restart reuses the checkpoints of completed population years.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    cubes = read_table(spark, data_dir, "cube_cells")
    changes = read_table(spark, data_dir, "code_changes")
    background_tasks = (
        partial(anchor_crosswalks, changes, anchor, edits),
        partial(centrality_2020, spark, data_dir, out_dir),
        partial(code_snapshots, spark, data_dir, out_dir, edits=edits),
        partial(save_unedited_log, changes, out_dir),
    )
    with row_counts() as rows_written, meanwhile(spark, *background_tasks) as (
        crosswalks_future,
        centrality_future,
        *_,
    ):
        with meanwhile(
            spark,
            lambda: publish_income(cubes, crosswalks_future.result().forward, out_dir),
        ) as (income_future,):
            cells = load_or_build_checkpoints(
                cubes, range(first_year, last_year + 1), out_dir
            )
            population = publish_population(
                cells, crosswalks_future.result().complete, cubes, out_dir
            )
    outputs = (
        "centrality_2020",
        "population_by_age",
        "household_income",
        "code_snapshots",
    )
    output_counts = {
        output: sum(
            count for name, count in rows_written.items() if name.startswith(output)
        )
        for output in outputs
    }
    report(
        literal_table(spark, "output STRING, rows BIGINT", output_counts.items()),
        out_dir,
        "municipal_outputs",
    )
    return (
        population.groupBy("year", "munid")
        .agg(F.sum("population").alias("population"))
        .join(income_future.result(), ["year", "munid"], "left")
        .join(centrality_future.result(), "munid", "left")
        .select("year", "munid", "population", "centrality", "nhouseholds", "income")
    )
