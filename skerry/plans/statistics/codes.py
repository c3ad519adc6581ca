"""Municipality code history: the change log, the crosswalk to an anchor date, code snapshots and centrality."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    struct,
    substr,
    year,
)

from skerry.functions.numbers import parse_code, parse_integer, require_integer
from skerry.functions.periods import parse_date
from skerry.operators.crosswalk import (
    Crosswalks,
    find_all_successors,
    resolve_codes_at_anchor,
    build_crosswalks,
    recode,
)
from skerry.session import materialize, resolve_output_dir
from skerry.sources.documents import explode_csv_records
from skerry.sources.lookups import parse_json_document
from skerry.sources.sinks import save_csv
from skerry.sources.tables import read_table

LOG_START = date(1986, 1, 1)
ANCHOR_DATE = date(2020, 1, 1)
CODE_DIGITS = 4
SNAPSHOT_PREFIX = "codes_at_"
CHANGE_TO_EDGE_COLUMNS = {"munid_from": "source", "munid_to": "target"}


@dataclass(frozen=True)
class ChangeLogEdits:
    """Corrections to the change log: ``(from, to)`` pairs to remove on any date, and ``(from, to, date)`` to add."""

    removed: Sequence[tuple[int, int]] = ()
    added: Sequence[tuple[int, int, date]] = ()


# Edits that give each split municipality a single continuous history.
CONTINUITY_EDITS = ChangeLogEdits(
    removed=(
        (114, 128),
        (412, 403),
        (720, 704),
        (1850, 1806),
        (5012, 5056),
        (5012, 5055),
        (1534, 1507),
        (1507, 1580),
    ),
    added=((1534, 1580, date(2024, 1, 1)),),
)


def parse_municipality_code(column: str) -> Column:
    """Parse a four-digit municipality code as an integer, returning null for any other region code."""
    return parse_code(col(column), CODE_DIGITS)


def parse_change_log(changes: DataFrame) -> DataFrame:
    """Parse the unedited change log, keeping valid changes from ``LOG_START`` onward with their municipality names."""
    return changes.select(
        "seq",
        parse_code(col("old_code")).alias("munid_from"),
        "old_name",
        parse_code(col("new_code")).alias("munid_to"),
        "new_name",
        parse_date(col("change_occurred")).alias("date"),
    ).filter(
        col("munid_from").isNotNull()
        & col("munid_to").isNotNull()
        & (col("date") >= lit(LOG_START))
    )


def apply_change_log_edits(
    changes: DataFrame, edits: ChangeLogEdits = CONTINUITY_EDITS
) -> DataFrame:
    """Parse the log and apply ``edits``. Added changes get the highest ``seq``, so they take priority on their date."""
    pair_key = concat_ws(">", "munid_from", "munid_to")
    removed_keys = [f"{source}>{target}" for source, target in edits.removed]
    filtered = (
        parse_change_log(changes)
        .select("seq", "munid_from", "munid_to", "date")
        .filter(~pair_key.isin(removed_keys))
    )
    if not edits.added:
        return filtered
    additions = [
        struct(col("last_seq") + offset, *map(lit, change))
        for offset, change in enumerate(edits.added, start=1)
    ]
    last_seq = changes.agg(coalesce(F.max("seq"), lit(0)).alias("last_seq"))
    return filtered.union(last_seq.select(inline(array(*additions))))


def anchor_codes(
    changes: DataFrame,
    anchor: date = ANCHOR_DATE,
    edits: ChangeLogEdits = CONTINUITY_EDITS,
    roll_back: bool = True,
) -> DataFrame:
    """Build the lookup table that ``recode`` uses to map municipalities to their codes as of the anchor date."""
    return resolve_codes_at_anchor(
        apply_change_log_edits(changes, edits).withColumnsRenamed(
            CHANGE_TO_EDGE_COLUMNS
        ),
        anchor,
        roll_back,
    )


def anchor_crosswalks(
    changes: DataFrame,
    anchor: date = ANCHOR_DATE,
    edits: ChangeLogEdits = CONTINUITY_EDITS,
) -> Crosswalks:
    """Build the ``anchor_codes`` lookups without and with ``roll_back``, for jobs that need both."""
    return build_crosswalks(
        apply_change_log_edits(changes, edits).withColumnsRenamed(
            CHANGE_TO_EDGE_COLUMNS
        ),
        anchor,
    )


def select_snapshot_documents(docs: DataFrame) -> DataFrame:
    """Select the ``date`` and ``body`` of each code snapshot with a valid date in its name."""
    snapshots = docs.filter(col("doc_name").startswith(SNAPSHOT_PREFIX))
    snapshot_date = parse_date(substr("doc_name", lit(len(SNAPSHOT_PREFIX) + 1)))
    return snapshots.select(snapshot_date.alias("date"), "body").filter(
        col("date").isNotNull()
    )


def parse_code_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse code snapshots into rows of ``code``, ``name`` and ``date``."""
    records = explode_csv_records(snapshots, ["code", "name"])
    return records.select(
        parse_integer(col("code"), "int").alias("code"), "name", "date"
    )


def parse_centrality_classes(docs: DataFrame) -> DataFrame:
    """Parse the centrality class of each listed municipality; a non-integer code fails the job."""
    schema = "STRUCT<correspondenceItems: ARRAY<STRUCT<sourceCode: STRING, targetCode: STRING>>>"
    items = parse_json_document(docs, "centrality", schema).select(
        inline("document.correspondenceItems")
    )
    return items.select(
        require_integer(
            col("sourceCode"), "A municipality code in the centrality document"
        ).alias("munid"),
        require_integer(col("targetCode"), "A class in the centrality document").alias(
            "centrality"
        ),
    )


def save_unedited_log(changes: DataFrame, out_dir: str) -> DataFrame:
    """Save the provider's change log before any edits, so that the edits can be audited."""
    return save_csv(parse_change_log(changes), out_dir, "change_log_unedited")


def change_log_edited(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    edits: ChangeLogEdits = CONTINUITY_EDITS,
) -> DataFrame:
    """Save the change log for auditing, and return it with the edits that keep split municipalities continuous."""
    changes = read_table(spark, data_dir, "code_changes")
    save_unedited_log(changes, resolve_output_dir(spark, out_dir))
    return apply_change_log_edits(changes, edits)


def code_crosswalk(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor: date = ANCHOR_DATE,
    edits: ChangeLogEdits = CONTINUITY_EDITS,
) -> DataFrame:
    """Map every code in the log to the anchor date, using both the forward-only and the complete crosswalk."""
    changes = read_table(spark, data_dir, "code_changes")
    codes = (
        apply_change_log_edits(changes, edits)
        .select(explode(array("munid_from", "munid_to")).alias("munid"))
        .distinct()
    )
    forward, complete = anchor_crosswalks(changes, anchor, edits)
    return recode(
        recode(codes, "munid", forward, "munid_forward"), "munid", complete, "munid2020"
    )


def code_successors(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor: date = ANCHOR_DATE,
    edits: ChangeLogEdits = CONTINUITY_EDITS,
) -> DataFrame:
    """List all successors of each municipality as of the anchor date, and flag the one the crosswalk selects."""
    changes = read_table(spark, data_dir, "code_changes")
    successors = find_all_successors(
        parse_change_log(changes).withColumnsRenamed(CHANGE_TO_EDGE_COLUMNS), anchor
    )
    return recode(
        successors,
        "code",
        anchor_codes(changes, anchor, edits, roll_back=False),
        "taken",
    ).select(
        col("code").alias("munid"),
        "successor",
        count("*").over(Window.partitionBy("code")).alias("branches"),
        (col("successor") == col("taken")).alias("chosen"),
    )


def code_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    edits: ChangeLogEdits = CONTINUITY_EDITS,
) -> DataFrame:
    """Combine the code snapshots for all change dates and, if non-empty, save them with the year range in the name."""
    change_dates = (
        apply_change_log_edits(read_table(spark, data_dir, "code_changes"), edits)
        .select("date")
        .distinct()
    )
    snapshots = select_snapshot_documents(
        read_table(spark, data_dir, "lookup_docs")
    ).join(change_dates, "date", "left_semi")
    codes = materialize(parse_code_snapshots(snapshots))
    first_year, last_year = codes.agg(year(F.min("date")), year(F.max("date"))).first()
    return (
        codes
        if first_year is None
        else save_csv(
            codes,
            resolve_output_dir(spark, out_dir),
            f"code_snapshots_{first_year}_{last_year}",
        )
    )


def centrality_2020(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the centrality class of each municipality as of 2020."""
    classes = parse_centrality_classes(read_table(spark, data_dir, "lookup_docs"))
    return save_csv(
        classes.orderBy("munid"), resolve_output_dir(spark, out_dir), "centrality_2020"
    )
