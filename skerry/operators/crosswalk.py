"""Resolve codes through a dated change log of mergers, splits and renumberings.

A change log has the columns ``source``, ``target``, ``date`` and ``seq``. Changes on the same date apply
simultaneously, so A to B and B to C on one date map A to B: the result is an ordered fold, not a transitive closure.
The per-date mappings are first composed into one lookup table, so that facts can be recoded with a single join.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    shiftright,
    size,
    struct,
    unix_date,
    when,
)

from skerry.session import materialize


class Crosswalks(NamedTuple):
    """Lookup tables for an anchor date: ``forward`` only rolls codes forward, ``complete`` also rolls them back."""

    forward: DataFrame
    complete: DataFrame


def _compose_pairs(mappings: DataFrame) -> DataFrame:
    """Compose the mappings of steps ``2n`` and ``2n + 1`` into a single mapping for step ``n``.

    Rows are partitioned by step and the join key ``at``. Each row of the earlier step is keyed by its successor, to
    chain with later changes from that code, and by its own code, to mark that later changes no longer apply to it.
    """
    is_earlier, code, successor, join_key = map(
        col, ("earlier", "code", "successor", "at")
    )
    keyed = (
        mappings.withColumns(
            {"earlier": col("step") % 2 == 0, "step": shiftright("step", 1)}
        )
        .withColumn(
            "at",
            explode(when(is_earlier, array(code, successor)).otherwise(array(code))),
        )
        .repartition("step", "at")
        .distinct()
    )
    window = Window.partitionBy("step", "at")
    next_codes = collect_set(when(~is_earlier, successor)).over(window)
    is_remapped = F.max(is_earlier & (code == join_key)).over(window)
    should_emit = when(is_earlier, successor == join_key).otherwise(~is_remapped)
    successors = when(
        should_emit,
        when(is_earlier & (size(next_codes) > 0), next_codes).otherwise(
            array(successor)
        ),
    )
    return keyed.withColumn("successors", successors).select(
        "step", "code", explode("successors").alias("successor")
    )


def _resolve_successors(changes: DataFrame, one_target: bool) -> DataFrame:
    """Return every final ``successor`` of each changed ``code`` after applying all changes.

    At each ``step`` in ascending order, a ``source`` is replaced by every ``target`` it has or, with ``one_target``, by
    the one with the highest ``seq``. Only the distinct steps (one per date) are collected to the driver, and each
    shuffle halves their number.
    """
    steps = sorted(changes.agg(collect_set("step")).first()[0]) or [0]
    if one_target:
        changes = changes.groupBy("step", "source").agg(
            max_by("target", "seq").alias("target")
        )
    step_index = array_position(lit(steps), col("step")) - 1
    mappings = changes.select(step_index, "source", "target").toDF(
        "step", "code", "successor"
    )
    for _ in range(max(len(steps) - 1, 1).bit_length()):
        mappings = _compose_pairs(mappings)
    return mappings.drop("step") if one_target else mappings.drop("step").distinct()


def find_all_successors(change_log: DataFrame, anchor_date: date) -> DataFrame:
    """Return every ``successor`` of each ``code`` changed on or before the anchor date, following all splits."""
    changes = change_log.filter(col("date") <= lit(anchor_date)).withColumn(
        "step", unix_date("date")
    )
    return _resolve_successors(changes, one_target=False)


def resolve_codes_at_anchor(
    change_log: DataFrame, anchor_date: date, roll_back: bool = True
) -> DataFrame:
    """Resolve each changed ``code`` to a single ``successor`` as of the anchor date.

    Changes up to and including the anchor date are applied oldest first. With ``roll_back``, later changes are then
    reverted, newest first. If a code has several targets on one date, the one with the highest ``seq`` is used.
    """
    is_after_anchor = col("date") > lit(anchor_date)
    epoch_day = unix_date("date").cast("bigint")
    forward = struct(epoch_day.alias("step"), "source", "target")
    backward = struct(
        (2**32 - epoch_day).alias("step"),
        col("target").alias("source"),
        col("source").alias("target"),
    )
    filtered_log = change_log if roll_back else change_log.filter(~is_after_anchor)
    changes = filtered_log.select(
        "seq", when(is_after_anchor, backward).otherwise(forward).alias("move")
    ).select("seq", "move.*")
    return _resolve_successors(changes, one_target=True)


def build_crosswalks(change_log: DataFrame, anchor_date: date) -> Crosswalks:
    """Build the ``resolve_codes_at_anchor`` lookup tables with and without rollback.

    Changes up to the anchor date make up most of the log, so they are composed only once.
    """
    forward = materialize(
        resolve_codes_at_anchor(change_log, anchor_date, roll_back=False)
    )
    backward = resolve_codes_at_anchor(
        change_log.filter(col("date") > lit(anchor_date)), anchor_date
    )
    mappings = forward.withColumn("step", lit(0)).unionByName(
        backward.withColumn("step", lit(1))
    )
    return Crosswalks(forward, _compose_pairs(mappings).drop("step"))


def recode(
    df: DataFrame, code_col: str, crosswalk: DataFrame, output_col: str | None = None
) -> DataFrame:
    """Map each code to its successor, in place or as ``output_col``. Unmatched codes pass through unchanged."""
    lookup = crosswalk.select(
        col("code").alias(code_col), col("successor").alias("_successor")
    )
    joined = df.join(lookup, code_col, "left")
    return joined.withColumn(
        output_col or code_col, coalesce("_successor", code_col)
    ).drop("_successor")
