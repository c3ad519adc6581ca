"""A join that stays balanced when one key, such as the fingerprint of a much copied text, holds most of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skerry.operators.execution import broadcast_if_small, prevent_broadcast
from skerry.session import materialize

ROWS_PER_SALT = 250_000


def _assign_salts(rows: DataFrame) -> DataFrame:
    """Equal rows as portions of at most ``ROWS_PER_SALT`` ``repeats``, which take their key's ``salts`` in turn."""
    portion, count = col("portion"), col("count")
    portions = explode(sequence(lit(0), ceil(count / ROWS_PER_SALT) - 1))
    placed = {
        "salt": (
            (pmod(xxhash64(*rows.columns), "salts") + portion) % col("salts")
        ).cast("int"),
        "repeats": least(count - portion * ROWS_PER_SALT, lit(ROWS_PER_SALT)).cast(
            "int"
        ),
    }
    distinct = rows.groupBy(*rows.columns).count()
    return (
        distinct.withColumn("portion", portions)
        .withColumns(placed)
        .drop("salts", "count", "portion")
    )


def salted_join(rows: DataFrame, counted: DataFrame, key: str) -> DataFrame:
    """The inner join of rows with a table that has each key once, with the ``count`` of its rows, which is dropped.

    A crowded key gets one salt for every ``ROWS_PER_SALT`` rows. Its rows are dealt over those by their content, so a
    retried task deals them alike, and its one row of the table is copied to each. Content cannot part equal rows, so
    those travel as counts and are repeated after the join.
    """
    counted = materialize(counted)
    salts = ceil(col("count") / ROWS_PER_SALT).cast("int")
    crowds = broadcast_if_small(
        counted.filter(salts > 1).select(key, salts.alias("salts"))
    )
    if crowds.isEmpty():
        return rows.join(prevent_broadcast(counted.drop("count")), key)
    uncrowded = rows.join(crowds, key, "left_anti").withColumns(
        {"salt": lit(0), "repeats": lit(1)}
    )
    dealt = uncrowded.unionByName(_assign_salts(rows.join(crowds, key)))
    copies = counted.withColumn("salt", explode(sequence(lit(0), salts - 1))).drop(
        "count"
    )
    joined = dealt.join(prevent_broadcast(copies), [key, "salt"])
    return joined.withColumn("repeats", explode(sequence(lit(1), "repeats"))).drop(
        "salt", "repeats"
    )
