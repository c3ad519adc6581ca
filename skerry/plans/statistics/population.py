"""Population by year, municipality and age, harmonised to the municipality codes valid on an anchor date."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    shiftright,
    when,
    xxhash64,
)

from skerry.functions.aggregates import total
from skerry.functions.numbers import parse_code, parse_integer
from skerry.functions.periods import parse_year
from skerry.operators.components import connected_components
from skerry.operators.crosswalk import recode
from skerry.operators.reshape import literal_table
from skerry.plans.statistics.codes import (
    ANCHOR_DATE,
    CODE_DIGITS,
    CONTINUITY_EDITS,
    ChangeLogEdits,
    anchor_codes,
    parse_municipality_code,
    save_unedited_log,
    parse_change_log,
)
from skerry.session import materialize, meanwhile, resolve_output_dir
from skerry.sources.incremental import PartitionedTable
from skerry.sources.sinks import publish_table, report
from skerry.sources.tables import read_table

log = logging.getLogger(__name__)

POPULATION_CUBE = "07459"
NATIONAL_REGION_CODE = "0"
FIRST_YEAR, LAST_YEAR = 1986, 2024
YEARS = range(FIRST_YEAR, LAST_YEAR + 1)
TOP_AGE = 105
CHECKPOINT_SCHEMA = (
    "year INT, munid INT, age INT, population BIGINT, fingerprint BIGINT"
)


def _filter_municipal_cells(cubes: DataFrame, years: Iterable[int]) -> DataFrame:
    is_municipal = (col("table_id") == POPULATION_CUBE) & (
        length("region") == CODE_DIGITS
    )
    return cubes.filter(is_municipal & col("tid").isin([str(year) for year in years]))


def _fingerprint() -> Column:
    """Sum the 40-bit hashes of the source cells. The result is order-independent and additive across groups."""
    return F.sum(shiftright(xxhash64("region", "alder", "value"), 24)).alias(
        "fingerprint"
    )


def _sum_by_raw_keys(cubes: DataFrame, years: Iterable[int]) -> DataFrame:
    """Aggregate cells by their raw string keys, so each key is parsed once rather than once per segment."""
    age = when(col("alder") == f"{TOP_AGE}+", TOP_AGE).otherwise(
        parse_code(col("alder"))
    )
    return (
        _filter_municipal_cells(cubes, years)
        .groupBy("tid", "region", "alder")
        .agg(total(parse_integer(col("value"))).alias("population"), _fingerprint())
        .select(
            col("tid").cast("int").alias("year"),
            parse_municipality_code("region").alias("munid"),
            age.alias("age"),
            "population",
            "fingerprint",
        )
    )


def aggregate_municipal_population(
    cubes: DataFrame, years: Iterable[int] = YEARS
) -> DataFrame:
    """Sum population across segments by year, original municipality code and age. Placeholders count as 0."""
    return _sum_by_raw_keys(cubes, years).drop("fingerprint").dropna()


def _get_checkpoint_statuses(
    checkpoints: PartitionedTable, cubes: DataFrame, years: Iterable[int]
) -> dict[int, str]:
    """Map each checkpointed year to the status of its source cells: ``unchanged``, ``changed`` or ``gone``."""
    saved_years = checkpoints.partitions().keys() & set(map(str, years))
    if not saved_years:
        return {}
    stored = (
        checkpoints.read(saved_years)
        .groupBy("year")
        .agg(F.sum("fingerprint"))
        .collect()
    )
    current = dict(
        _filter_municipal_cells(cubes, map(int, saved_years))
        .groupBy("tid")
        .agg(_fingerprint())
        .collect()
    )
    return {
        year: (
            "gone"
            if str(year) not in current
            else "unchanged" if current[str(year)] == fingerprint else "changed"
        )
        for year, fingerprint in stored
    }


def load_or_build_checkpoints(
    cubes: DataFrame, years: range, out_dir: str, rebuild_changed: bool = True
) -> DataFrame:
    """Return the result of ``aggregate_municipal_population`` from yearly checkpoints, building them as needed.

    Each checkpoint stores a fingerprint of its source cells. Only missing years are built, plus changed years if
    ``rebuild_changed`` is set. A checkpoint is kept if its source cells no longer exist. Every checkpoint that no
    longer matches the source is reported.
    """
    spark = cubes.sparkSession
    checkpoints = PartitionedTable(
        spark,
        f"{out_dir}/population_checkpoints",
        CHECKPOINT_SCHEMA,
        col("year"),
        "year",
    )
    statuses = _get_checkpoint_statuses(checkpoints, cubes, years)
    rebuilt = {
        year
        for year, status in statuses.items()
        if rebuild_changed and status == "changed"
    }
    if years_to_build := [
        year for year in years if year not in statuses or year in rebuilt
    ]:
        checkpoints.replace(_sum_by_raw_keys(cubes, years_to_build))
    if statuses:
        stale = [
            (year, status, year in rebuilt)
            for year, status in sorted(statuses.items())
            if status != "unchanged"
        ]
        for row in stale:
            log.warning(
                "The landed cells of %d are %s since its checkpoint was written; rebuilt: %s",
                *row,
            )
        stale_df = literal_table(
            spark, "year INT, cells STRING, rebuilt BOOLEAN", stale
        )
        report(stale_df, out_dir, "outdated_population_years")
    return checkpoints.read(map(str, years)).drop("fingerprint").dropna()


def drop_unpopulated_years(cells: DataFrame) -> DataFrame:
    """Drop municipality-years with zero population, which is how the cube shows a code outside its validity period."""
    total_population = F.sum("population").over(Window.partitionBy("year", "munid"))
    return (
        cells.withColumn("residents", total_population)
        .filter(col("residents") != 0)
        .drop("residents")
    )


def harmonise_codes(cells: DataFrame, successors: DataFrame) -> DataFrame:
    """Map populated municipalities to their successor codes and re-aggregate, preserving yearly totals."""
    recoded = recode(drop_unpopulated_years(cells), "munid", successors)
    return recoded.groupBy("year", "munid", "age").agg(
        F.sum("population").alias("population")
    )


def build_population_panel(
    spark: SparkSession, data_dir: str, years: Iterable[int] = YEARS
) -> DataFrame:
    """Build the harmonised panel directly from the source cells, for use in downstream jobs."""
    cells = aggregate_municipal_population(
        read_table(spark, data_dir, "cube_cells"), years
    )
    return harmonise_codes(
        cells, anchor_codes(read_table(spark, data_dir, "code_changes"))
    )


def reconcile_national_totals(panel: DataFrame, cubes: DataFrame) -> DataFrame:
    """Compare each year's municipal sum with the published national total, and log the first five years."""
    is_national = (
        (col("table_id") == POPULATION_CUBE)
        & (col("region") == NATIONAL_REGION_CODE)
        & (col("alder") == "")
    )
    national_totals = (
        cubes.filter(is_national)
        .groupBy(parse_year(col("tid")).alias("year"))
        .agg(F.sum(parse_integer(col("value"))).alias("national"))
    )
    reconciliation = materialize(
        panel.groupBy("year")
        .agg(F.sum("population").alias("muni_sum"))
        .join(national_totals, "year", "left")
        .withColumn("difference", F.abs(col("muni_sum") - col("national")))
    )
    for row in reconciliation.orderBy("year").take(5):
        log.info("Population in %d: municipalities %s, nation %s, difference %s", *row)
    return reconciliation


def publish_population(
    cells: DataFrame, successors: DataFrame, cubes: DataFrame, out_dir: str
) -> DataFrame:
    """Publish the harmonised panel and report each year's difference from the national total."""
    panel = publish_table(
        harmonise_codes(cells, successors), out_dir, "population_by_age"
    )
    report(
        reconcile_national_totals(panel, cubes), out_dir, "population_reconciliation"
    )
    return panel


def population_by_age(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    anchor: date = ANCHOR_DATE,
    edits: ChangeLogEdits = CONTINUITY_EDITS,
    rebuild_changed: bool = True,
) -> DataFrame:
    """Write population by year, municipality and age, mapping all codes to those valid on the anchor date.

    Municipal cells are checkpointed per year under their original codes, so a restart builds only missing or changed
    years, and changing the anchor date requires no rebuild. Changed years are reported even if they are not rebuilt.
    Differences from the national total are reported and never fail the job.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    cubes = read_table(spark, data_dir, "cube_cells")
    changes = read_table(spark, data_dir, "code_changes")
    years = range(first_year, last_year + 1)
    with meanwhile(
        spark, lambda: materialize(anchor_codes(changes, anchor, edits))
    ) as (successors_future,):
        cells = load_or_build_checkpoints(cubes, years, out_dir, rebuild_changed)
        save_unedited_log(changes, out_dir)
    return publish_population(cells, successors_future.result(), cubes, out_dir)


def population_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each year of the harmonised population panel against the national total."""
    return reconcile_national_totals(
        build_population_panel(spark, data_dir),
        read_table(spark, data_dir, "cube_cells"),
    )


def stable_region_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly population for regions with stable boundaries: the connected components of the code change log."""
    edges = parse_change_log(read_table(spark, data_dir, "code_changes"))
    components = connected_components(edges, "munid_from", "munid_to").toDF(
        "code", "successor"
    )
    region_sizes = components.groupBy(col("successor").alias("region_id")).agg(
        count("*").alias("codes")
    )
    municipal_totals = (
        aggregate_municipal_population(read_table(spark, data_dir, "cube_cells"))
        .groupBy("year", "munid")
        .agg(F.sum("population").alias("population"))
        .filter(col("population") != 0)
    )
    return (
        recode(municipal_totals, "munid", components, "region_id")
        .groupBy("year", "region_id")
        .agg(F.sum("population").alias("population"))
        .join(region_sizes, "region_id", "left")
        .select(
            "year", "region_id", coalesce("codes", lit(1)).alias("codes"), "population"
        )
    )
