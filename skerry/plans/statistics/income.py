"""Household counts and after-tax income per municipality and year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, try_divide, when

from skerry.functions.aggregates import total, weighted_mean
from skerry.functions.numbers import parse_integer, parse_number
from skerry.operators.crosswalk import recode
from skerry.operators.reshape import pivot_columns, pivot_strict
from skerry.plans.statistics.codes import (
    ANCHOR_DATE,
    CONTINUITY_EDITS,
    ChangeLogEdits,
    anchor_codes,
    parse_municipality_code,
)
from skerry.plans.statistics.national import parse_yearly_prices
from skerry.plans.statistics.quality import SUPPRESSED
from skerry.session import resolve_output_dir
from skerry.sources.sinks import publish_table
from skerry.sources.tables import read_table

INCOME_CUBE = "06944"
MEASURES = {"AntallHushold": "nhouseholds", "InntSkatt": "income_posttax"}


def pivot_income_measures(cubes: DataFrame) -> DataFrame:
    """Pivot count and income for all households by year, segment and original code; one of the two may be null."""
    cell_filter = (
        (col("table_id") == INCOME_CUBE)
        & col("contentscode").isin(*MEASURES)
        & (parse_number(col("husholdtype")) == 0)
    )
    return (
        cubes.filter(cell_filter)
        .withColumns(
            {
                "year": parse_integer(col("tid"), "int"),
                "munid": parse_municipality_code("region"),
            }
        )
        .groupBy("year", "munid", "segment")
        .agg(
            *pivot_columns("contentscode", parse_integer(col("value")), MEASURES, F.sum)
        )
        .dropna(subset=["year", "munid"])
        .dropna(how="all", subset=list(MEASURES.values()))
    )


def compute_mean_income(
    measures: DataFrame, crosswalk: DataFrame, matched_weights: bool = False
) -> DataFrame:
    """Compute the household count and weighted mean income per year and successor code.

    Households with suppressed income stay in the denominator, lowering the mean, unless ``matched_weights`` is set.
    """
    households = col("nhouseholds")
    income = col("income_posttax")
    weight = when(income.isNotNull(), households) if matched_weights else households
    return (
        recode(measures, "munid", crosswalk)
        .groupBy("year", "munid")
        .agg(
            total(households).alias("nhouseholds"),
            weighted_mean(income, weight).alias("income"),
        )
    )


def publish_income(
    cubes: DataFrame, crosswalk: DataFrame, out_dir: str, matched_weights: bool = False
) -> DataFrame:
    """Aggregate the income cube by successor code with ``compute_mean_income`` and write the result."""
    income = compute_mean_income(
        pivot_income_measures(cubes), crosswalk, matched_weights
    )
    return publish_table(
        income.withColumn("nhouseholds", col("nhouseholds").cast("double")),
        out_dir,
        "household_income",
    )


def household_income(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    anchor: date = ANCHOR_DATE,
    edits: ChangeLogEdits = CONTINUITY_EDITS,
    roll_back: bool = False,
    matched_weights: bool = False,
) -> DataFrame:
    """Write households and mean income per year and municipality, with older codes rolled forward to the anchor date.

    Codes created after the anchor date are left unchanged unless ``roll_back`` is set.
    """
    crosswalk = anchor_codes(
        read_table(spark, data_dir, "code_changes"), anchor, edits, roll_back
    )
    cubes = read_table(spark, data_dir, "cube_cells")
    return publish_income(
        cubes, crosswalk, resolve_output_dir(spark, out_dir), matched_weights
    )


def real_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation-adjusted income from rows with both measures, using anchor codes to keep years comparable."""
    measures = pivot_income_measures(read_table(spark, data_dir, "cube_cells"))
    complete_measures = measures.filter(
        (col("nhouseholds") > 0) & col("income_posttax").isNotNull()
    )
    income = compute_mean_income(
        complete_measures, anchor_codes(read_table(spark, data_dir, "code_changes"))
    )
    previous_year_window = (
        Window.partitionBy("munid").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        income.join(
            parse_yearly_prices(read_table(spark, data_dir, "lookup_docs")),
            "year",
            "left",
        )
        .withColumn("real_income", try_divide(col("income") * 100, "cpi"))
        .withColumn(
            "growth_factor",
            try_divide("real_income", F.max("real_income").over(previous_year_window)),
        )
        .drop("cpi")
    )


def income_cube_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the income cube to wide format for all region levels and household types, flagging suppressed values."""
    return pivot_strict(
        read_table(spark, data_dir, "cube_cells").filter(
            col("table_id") == INCOME_CUBE
        ),
        ["segment", "region", "husholdtype", "tid"],
        "contentscode",
        parse_integer(col("value")),
        MEASURES,
        bool_or(col("value").eqNullSafe(SUPPRESSED)).alias("suppressed"),
    )
