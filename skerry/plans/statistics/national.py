"""National time series: consumer prices, GDP and population."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skerry.functions.numbers import parse_number
from skerry.functions.periods import (
    parse_month,
    parse_quarter,
    parse_year,
    quarter_label,
    to_quarter_index,
)
from skerry.operators.reshape import pivot_strict, union_by_name
from skerry.plans.statistics.population import NATIONAL_REGION_CODE
from skerry.plans.statistics.quarters import (
    HISTORY_START,
    QUARTERLY_CUBE,
    SPLICE_DATE,
    YEARLY_CUBE,
    parse_population_counts,
    splice_quarters,
)
from skerry.session import cached, resolve_output_dir
from skerry.sources.lookups import parse_national_cube
from skerry.sources.sinks import save_csv
from skerry.sources.tables import read_table

log = logging.getLogger(__name__)

MONTHLY_PRICES_CUBE = "08981"
YEARLY_PRICES_CUBE = "08184"

# The GDP cube ID, its constant-price seasonally adjusted measure, and its total and mainland series.
GDP_CUBE = "09190"
GDP_MEASURE = "FastePriserSesJust"
GDP_SERIES = {"bnpb.nr23_9": "gdp", "bnpb.nr23_9fn": "gdp_mainland"}


def parse_yearly_prices(docs: DataFrame) -> DataFrame:
    """Parse the yearly consumer price index; placeholder values become null."""
    cells = parse_national_cube(docs, YEARLY_PRICES_CUBE, ["Tid"])
    prices = cells.select(
        parse_year(col("tid")).alias("year"), parse_number(col("value")).alias("cpi")
    )
    return prices.filter(col("year").isNotNull())


def parse_monthly_prices(docs: DataFrame) -> DataFrame:
    """Parse the monthly consumer price index, dropping the annual averages that the cube lists as an extra month."""
    cells = parse_national_cube(docs, MONTHLY_PRICES_CUBE, ["Maaned", "Tid"])
    month = parse_month(col("tid"), col("maaned"))
    prices = cells.select(month.alias("date"), parse_number(col("value")).alias("cpi"))
    return prices.filter(col("date").isNotNull())


def parse_quarterly_gdp(docs: DataFrame) -> DataFrame:
    """Parse total and mainland GDP by ``quarter`` index; a duplicate cell fails the job."""
    cube = parse_national_cube(docs, GDP_CUBE, ["Makrost", "ContentsCode", "Tid"])
    cells = cube.filter(col("contentscode") == GDP_MEASURE)
    pivoted = pivot_strict(
        cells, ["tid"], "makrost", parse_number(col("value")), GDP_SERIES
    )
    return pivoted.select(
        parse_quarter(col("tid")).alias("quarter"), *GDP_SERIES.values()
    )


def cpi_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly consumer price index in date order."""
    prices = parse_monthly_prices(read_table(spark, data_dir, "lookup_docs"))
    return save_csv(
        prices.orderBy("date"), resolve_output_dir(spark, out_dir), "cpi_monthly"
    )


def cpi_yearly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the yearly consumer price index."""
    prices = parse_yearly_prices(read_table(spark, data_dir, "lookup_docs"))
    return save_csv(prices, resolve_output_dir(spark, out_dir), "cpi_yearly")


def gdp_population(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = HISTORY_START,
    splice: date = SPLICE_DATE,
) -> DataFrame:
    """Write total GDP, mainland GDP and population per quarter, with population interpolated before the splice date."""
    docs = read_table(spark, data_dir, "lookup_docs")
    cells = union_by_name(
        parse_national_cube(
            docs, cube_id, ["Region", "ContentsCode", "Tid"]
        ).withColumn("table_id", lit(cube_id))
        for cube_id in (YEARLY_CUBE, QUARTERLY_CUBE)
    )
    quarter = col("quarter")
    with cached(
        parse_population_counts(
            cells.filter(col("region") == NATIONAL_REGION_CODE), ["region"]
        )
    ) as counts:
        if (
            counts.filter(
                (col("source") == "quarterly") & (quarter == to_quarter_index(splice))
            )
            .dropna()
            .isEmpty()
        ):
            log.warning(
                "No quarterly population for the quarter of %s; the series may jump at the splice",
                splice,
            )
        is_historical = quarter.between(
            to_quarter_index(start), to_quarter_index(splice) - 1
        )
        table = (
            parse_quarterly_gdp(docs)
            .join(splice_quarters(counts, ["region"], start, splice), "quarter", "left")
            .filter(is_historical | col("source").isNotNull())
            .select(
                quarter_label(quarter).alias("time"), *GDP_SERIES.values(), "population"
            )
        )
        return save_csv(
            table.orderBy("time"), resolve_output_dir(spark, out_dir), "gdp_population"
        )
