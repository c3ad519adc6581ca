"""Data quality checks for the regional statistics cubes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_if,
    lit,
    substring,
    when,
)

from skerry.functions.aggregates import total
from skerry.functions.numbers import parse_integer
from skerry.functions.periods import year_start, parse_year
from skerry.plans.statistics.codes import (
    parse_code_snapshots,
    parse_municipality_code,
    select_snapshot_documents,
)
from skerry.sources.tables import read_table

NOT_APPLICABLE = "."
SUPPRESSED = ":"


def cube_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placeholders, unparseable values, and empty or unlisted municipalities per cube and period.

    A municipality is unlisted if it has data but is missing from the code list in effect at the start of the year.
    """
    value, number = col("value"), col("number")
    metrics = {
        "cells": count("*"),
        "missing": count_if(value.isNull()),
        "not_applicable": count_if(value == NOT_APPLICABLE),
        "suppressed": count_if(value == SUPPRESSED),
        "invalid": count_if(number.isNull() & ~value.isin(NOT_APPLICABLE, SUPPRESSED)),
    }
    region_metrics = (
        read_table(spark, data_dir, "cube_cells")
        .withColumn("number", parse_integer(value))
        .groupBy("table_id", "tid", parse_municipality_code("region").alias("code"))
        .agg(
            total(number).alias("total"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )

    snapshots = select_snapshot_documents(read_table(spark, data_dir, "lookup_docs"))
    listed_codes = (
        parse_code_snapshots(snapshots)
        .select("date", "code", lit(True).alias("listed"))
        .distinct()
    )
    with_snapshot_date = region_metrics.withColumns(
        {
            "dates": snapshots.agg(collect_set("date")).scalar(),
            "new_year": year_start(parse_year(substring("tid", 1, 4))),
        }
    ).withColumn(
        "date",
        array_max(
            F.filter("dates", lambda snapshot_date: snapshot_date <= col("new_year"))
        ),
    )

    is_municipal = col("code").isNotNull()
    is_empty = col("total") == 0
    unlisted_count = count_if(is_municipal & ~is_empty & col("listed").isNull())
    return (
        with_snapshot_date.join(listed_codes, ["date", "code"], "left")
        .groupBy("table_id", "tid")
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            count_if(is_municipal & is_empty).alias("empty_municipalities"),
            when(count("date") > 0, unlisted_count).alias("unlisted_municipalities"),
        )
    )
