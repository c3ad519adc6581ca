"""Quarterly population: interpolated from yearly counts until true quarterly counts begin."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from skerry.functions.numbers import parse_number
from skerry.functions.periods import (
    parse_quarter,
    parse_year,
    quarter_before_year,
    to_quarter_index,
    quarter_start,
)
from skerry.operators.series import interpolate
from skerry.sources.tables import read_table

# Table IDs of the yearly and quarterly population cubes, and the measure to read from each.
YEARLY_CUBE = "06913"
YEARLY_MEASURE = "Folkemengde"
QUARTERLY_CUBE = "01222"
QUARTERLY_MEASURE = "Folketallet11"

HISTORY_START = date(1977, 10, 1)
SPLICE_DATE = date(1997, 10, 1)


def parse_population_counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse the cells of both cubes into rows with a ``quarter`` index, ``population`` and ``source``."""
    is_yearly = (col("table_id") == YEARLY_CUBE) & (
        col("contentscode") == YEARLY_MEASURE
    )
    is_quarterly = (col("table_id") == QUARTERLY_CUBE) & (
        col("contentscode") == QUARTERLY_MEASURE
    )
    quarter = when(is_yearly, quarter_before_year(parse_year(col("tid")))).otherwise(
        parse_quarter(col("tid"))
    )
    return cells.filter((is_yearly | is_quarterly) & quarter.isNotNull()).select(
        *keys,
        quarter.alias("quarter"),
        parse_number(col("value")).alias("population"),
        when(is_yearly, "yearly").otherwise("quarterly").alias("source"),
    )


def splice_quarters(
    counts: DataFrame, keys: Sequence[str], start: date, splice: date
) -> DataFrame:
    """Interpolate each series by quarter from ``start``, then append its quarterly counts from ``splice`` onwards.

    The observed count for the splice quarter, if any, is the interpolation endpoint, which keeps the series continuous.
    """
    start_idx = to_quarter_index(start)
    splice_idx = to_quarter_index(splice)
    quarter = col("quarter")
    population = col("population")
    is_quarterly = col("source") == "quarterly"
    known_points = (
        counts.filter(
            when(is_quarterly, quarter == splice_idx).otherwise(
                quarter.between(start_idx, splice_idx)
            )
        )
        .groupBy(*keys, "quarter")
        .agg(
            coalesce(F.max(when(is_quarterly, population)), F.max(population)).alias(
                "population"
            )
        )
    )
    spans = (
        counts.select(*keys)
        .distinct()
        .withColumns({"first": lit(start_idx), "last": lit(splice_idx)})
    )
    history = interpolate(
        known_points, spans, keys, "quarter", "population"
    ).withColumn("source", lit("yearly"))
    return history.filter(quarter < splice_idx).unionByName(
        counts.filter(is_quarterly & (quarter >= splice_idx))
    )


def regional_population_quarterly(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    splice: date = SPLICE_DATE
) -> DataFrame:
    """Build the quarterly population of every segment and region at once."""
    series_keys = ["segment", "region"]
    counts = parse_population_counts(
        read_table(spark, data_dir, "cube_cells"), series_keys
    )
    return splice_quarters(counts, series_keys, start, splice).withColumn(
        "quarter", quarter_start(col("quarter"))
    )
