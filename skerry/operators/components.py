"""Connected components by hooking and pointer jumping.

Each iteration hooks every node to its smallest neighbour and then repoints it to that neighbour's parent, so even a
long chain converges in a logarithmic number of iterations. Adjacency lists are never collected, and both sides of every
join are materialized, which lets Spark split the skewed partition of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from skerry.session import materialize


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Run one iteration, shortening paths while preserving connectivity. Changed edges are flagged as ``moved``."""
    parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
    is_hooked = col("low") != col("parent")
    members = edges.join(parents, "high").select(
        when(is_hooked, col("low")).otherwise(col("high")).alias("member"),
        "parent",
        is_hooked.alias("hooked"),
    )
    with_grandparents = members.join(
        parents.toDF("parent", "grandparent"), "parent", "left"
    )
    endpoints = [
        col("member").alias("high"),
        coalesce("grandparent", "parent").alias("low"),
    ]
    return with_grandparents.groupBy(*endpoints).agg(
        F.max(col("hooked") | col("grandparent").isNotNull()).alias("moved")
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` that has an edge to another node, labelled with the smallest node in its ``component``."""
    endpoints = [
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    ]
    edges = materialize(
        df.filter(col(src_col) != col(dst_col))
        .select(*endpoints, lit(True).alias("moved"))
        .distinct()
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize(_hook_and_jump(edges))
    return edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()
