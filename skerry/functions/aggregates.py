"""Aggregates with null and zero handling shared across jobs. All support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    covar_pop,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if the group has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean, or null if the weights sum to 0. Weights of null values count in the denominator."""
    return try_divide(total(weight.cast("double") * value), F.sum(weight))


def collect_ordered(order_by: str, value: str) -> Column:
    """Collect a group's values into an array sorted by ``order_by``. Use only for groups known to be small."""
    return sort_array(collect_list(struct(order_by, value)))[value]


def varies(value: Column | str) -> Column:
    """Return whether a group has more than one distinct non-null value."""
    return ~F.min(value).eqNullSafe(F.max(value))


def has_conflicting_values(value: Column | str) -> Column:
    """Return whether a group has more than one distinct value, counting null as a value."""
    return varies(value) | count(value).between(1, count("*") - 1)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of complete pairs.

    The result is null if either column is constant, where ``corr`` would divide by zero.
    """
    return when(
        varies(x) & varies(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
