"""Reshaping DataFrames: pivots, unions and schema enforcement."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    assert_true,
    col,
    concat,
    count_if,
    from_json,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the schema's columns, in order. Missing columns and failed casts become null."""
    return df.select(
        [
            (df[field.name] if field.name in df.columns else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(1).limit(0).drop("id"), schema)


def literal_table(
    spark: SparkSession, schema: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal records. Unlike ``createDataFrame``, this needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, record, strict=True)) for record in records]
    )
    return spark.tvf.inline(from_json(lit(records_json), ArrayType(struct_type)))


def pivot_columns(
    pivot_col: str,
    value: Column,
    column_names: Mapping[str, str],
    aggregate: Callable[[Column], Column],
) -> list[Column]:
    """Return an aggregate of ``value`` per label in ``column_names``. Unlike ``pivot``, these need only one shuffle."""
    return [
        aggregate(when(col(pivot_col) == label, value)).alias(name)
        for label, name in column_names.items()
    ]


def pivot_strict(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value: Column,
    column_names: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot the labels in ``column_names`` into columns, and fail the job if a key has a duplicate label."""
    max_label_count = array_max(
        array(*[count_if(col(pivot_col) == label) for label in column_names])
    )
    error_message = concat(
        lit(f"Repeated {pivot_col} cell at "), to_json(struct(*keys))
    )
    return (
        df.filter(col(pivot_col).isin(*column_names))
        .groupBy(*keys)
        .agg(
            *pivot_columns(pivot_col, value, column_names, F.max),
            *extra_aggs,
            max_label_count.alias("_copies"),
        )
        .filter(assert_true(col("_copies") == 1, error_message).isNull())
        .drop("_copies")
    )
