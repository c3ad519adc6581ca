"""Age and cohort statistics from the population panel, which has about 100 rows per municipality and year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from skerry.functions.aggregates import total, weighted_mean
from skerry.operators.execution import evaluate_once
from skerry.plans.statistics.codes import parse_centrality_classes
from skerry.plans.statistics.population import (
    LAST_YEAR,
    TOP_AGE,
    build_population_panel,
)
from skerry.sources.tables import read_table

WORKING_AGES = (20, 66)


def age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age group totals, median age, mean age and dependency ratio per municipality and year."""
    age = col("age")
    population = col("population")
    cumulative_window = Window.partitionBy("year", "munid").orderBy("age")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_population = F.sum(population) > 0
    return (
        build_population_panel(spark, data_dir)
        .withColumn(
            "past_half",
            F.sum(population).over(cumulative_window) * 2
            >= F.sum(population).over(total_window),
        )
        .groupBy("year", "munid")
        .agg(
            F.sum(population).alias("population"),
            total(when(age < WORKING_AGES[0], population)).alias("young"),
            total(when(age.between(*WORKING_AGES), population)).alias("working"),
            total(when(age > WORKING_AGES[1], population)).alias("old"),
            when(has_population, F.min(when(col("past_half"), age))).alias(
                "median_age"
            ),
            when(has_population, weighted_mean(age, population)).alias("mean_age"),
        )
        .withColumn(
            "dependency_ratio", try_divide(col("young") + col("old"), "working")
        )
    )


def cohort_change_by_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year population change of birth cohorts by centrality class and age."""
    cohort_window = Window.partitionBy("munid", col("year") - col("age")).orderBy(
        "year"
    )
    previous_population = when(
        lag("year").over(cohort_window) == col("year") - 1,
        lag("population").over(cohort_window),
    )
    return (
        build_population_panel(spark, data_dir)
        .filter(col("age") < TOP_AGE)
        .withColumn("previous", previous_population)
        .filter(col("previous").isNotNull())
        .join(
            parse_centrality_classes(read_table(spark, data_dir, "lookup_docs")),
            "munid",
            "left",
        )
        .groupBy("year", coalesce("centrality", lit(0)).alias("centrality"), "age")
        .agg(
            count("*").alias("municipalities"),
            F.sum("population").alias("population"),
            F.sum("previous").alias("previous"),
        )
        .withColumn("net_change", col("population") - col("previous"))
        .withColumn("ratio", try_divide("population", "previous"))
    )


def _population_by_age(year: int) -> Column:
    """Aggregate one year's population into an array indexed by age."""
    entry = when(
        (col("year") == year) & (col("age") <= TOP_AGE), struct("age", "population")
    )
    by_age = map_from_entries(collect_list(entry))
    ages = sequence(lit(0), lit(TOP_AGE))
    return transform(ages, lambda age: coalesce(try_element_at(by_age, age), lit(0.0)))


def _advance_ages(pyramid: Column) -> Column:
    """Shift each cohort up one age, accumulating into the open-ended top age group and holding age 0 constant."""
    top_age_count = pyramid[TOP_AGE - 1] + pyramid[TOP_AGE]
    return concat(
        array(pyramid[0]), F.slice(pyramid, 1, TOP_AGE - 1), array(top_age_count)
    )


def population_projection(
    spark: SparkSession, data_dir: str, *, base_year: int = LAST_YEAR, horizon: int = 10
) -> DataFrame:
    """Project each municipality's population by age, applying the base year's cohort change ratios every year."""
    pyramids = (
        build_population_panel(spark, data_dir, [base_year - 1, base_year])
        .groupBy("munid")
        .agg(
            F.max("year").alias("last"),
            _population_by_age(base_year).alias("latest"),
            _population_by_age(base_year - 1).alias("earlier"),
        )
        .filter(col("last") == base_year)
    )
    ratios = transform(
        _advance_ages(col("earlier")),
        lambda base, age: when((age == 0) | (base == 0), 1.0).otherwise(
            col("latest")[age] / base
        ),
    )

    def project_next_year(acc: Column, _: Column) -> Column:
        next_pyramid = zip_with(
            "ratios",
            _advance_ages(element_at(acc, -1)),
            lambda ratio, base: ratio * base,
        )
        return array_append(acc, next_pyramid)

    projections = aggregate(
        array_repeat(lit(0), horizon), array("latest"), project_next_year
    )
    return (
        evaluate_once(pyramids, "ratios", ratios)
        .select("munid", posexplode(projections).alias("ahead", "pyramid"))
        .filter(col("ahead") > 0)
        .select(
            (col("ahead") + base_year).alias("year"),
            "munid",
            posexplode("pyramid").alias("age", "population"),
        )
    )
