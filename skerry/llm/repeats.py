"""Exact substring deduplication of long passages using sharded suffix arrays.

A *window* is a fixed-length byte substring of a single text. The search has four steps:

1. Assign each window an anchor (minimizer) that depends only on its bytes. A window with a unique anchor cannot repeat,
   so only excerpts around the other anchors are kept. Hashes only prune candidates; they never confirm a match.
2. Sort excerpts by their minimum anchor to colocate similar ones, and split them into shards of bounded size. A heavily
   duplicated passage produces more shards rather than larger ones.
3. Build a suffix array and a longest common prefix (LCP) array per shard to find the windows repeated within it.
4. For anchors that occur in several shards, merge the suffix arrays by binary search, restricted to that anchor's
   windows. The windows of a frequent anchor are first hash-partitioned by content. If the anchor occurs in many shards,
   they are merged in salted groups first, and the distinct windows of those groups are then merged again.

A single search supports several window lengths. A longer window uses the anchor of the shortest window at the same
offset, and one LCP array identifies the repeats of every length.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skerry.llm.batches import map_batches, map_text_chunks
from skerry.llm.corpus import select_keyed_rows, select_keyed_texts
from skerry.llm.joins import salted_join
from skerry.llm.repeat_tasks import (
    FINDING_SCHEMA,
    MERGE_BATCH_SIZE,
    SLICE_WINDOWS,
    anchor_runs,
    merge_shards,
    search_shards,
)
from skerry.llm.suffix_arrays import MAX_BYTES
from skerry.operators.execution import (
    broadcast_if_small,
    evaluate_once,
    let,
    prevent_broadcast,
)
from skerry.operators.key_filters import might_contain_key
from skerry.operators.numbering import POSITION_BITS
from skerry.operators.reshape import union_by_name
from skerry.session import materialize

WINDOW_BYTES = 400
# Shared runs that start in the same block of a text are grouped into one excerpt.
BLOCK_BYTES = 2**13
# Anchors that occur in more shards than this are salted and merged in two levels.
MAX_UNSALTED_SHARDS = 16
RUNS_TYPE = "ARRAY<STRUCT<anchor: BIGINT, first: INT, end: INT, recurs: BOOLEAN>>"
SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


class PassageThresholds(NamedTuple):
    """Thresholds for removing a span of repeated windows: it must reach ``enough_bytes`` or ``enough_words``."""

    window: int
    enough_bytes: int = 0
    enough_words: int | None = None


# More than 50 words, or at least 400 bytes. The window is short enough to fit within 51 three-letter words.
LONG_PASSAGES = PassageThresholds(window=200, enough_bytes=400, enough_words=51)


def _find_shared_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the window runs whose anchor occurs more than once in the corpus."""
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, runs {RUNS_TYPE}"
    runs = materialize(
        map_text_chunks(texts, partial(anchor_runs, window=window), schema)
    ).select("doc", inline("runs"))
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("count")
    )
    shared_anchors = materialize(anchor_counts.where(col("count") > 1))
    return salted_join(
        runs.drop("recurs").where(might_contain_key(shared_anchors.select("anchor"))),
        shared_anchors,
        "anchor",
    )


def _build_excerpts(runs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return one row per ``excerpt`` with its document key, ``start``, ``n_starts``, ``runs`` and ``shard``."""
    excerpts = runs.groupBy(
        "doc", floor(col("first") / BLOCK_BYTES).alias("block")
    ).agg(
        F.min("anchor").alias("home"),
        F.min("first").alias("start"),
        (F.max("end") - F.min("first")).alias("n_starts"),
        (F.max("end") + window - 1 - F.min("first")).alias("size"),
        collect_set(struct("anchor", "first", "end")).alias("runs"),
        count("*").alias("count"),
    )
    extra_columns = {
        "excerpt": monotonically_increasing_id(),
        "repeated_row": col("count") > F.size("runs"),
    }
    numbered = materialize(
        excerpts.orderBy("home", "size", "doc", "block").withColumns(extra_columns)
    )
    partition_base = shiftleft(shiftright("excerpt", POSITION_BITS), POSITION_BITS)
    byte_offset = F.sum("size").over(
        Window.partitionBy(partition_base).orderBy("excerpt")
    ) - col("size")
    sharded = numbered.withColumn(
        "shard", partition_base + floor(byte_offset / shard_bytes)
    )
    return materialize(
        sharded.select(
            "shard", "excerpt", "doc", "start", "n_starts", "repeated_row", "runs"
        )
    )


def _build_shards(
    texts: DataFrame, excerpts: DataFrame, window: int, part_windows: int
) -> DataFrame:
    """Return one row per shard with its ``excerpts``, including their bytes, and cross-shard runs (``crossing``)."""
    runs = excerpts.select("shard", "excerpt", inline("runs"))
    anchor_stats = runs.groupBy("anchor").agg(
        (F.min("shard") < F.max("shard")).alias("crosses"),
        ceil(F.sum(col("end") - col("first")) / part_windows).alias("parts"),
        approx_count_distinct("shard", rsd=0.2).alias("shards"),
        count("*").alias("count"),
    )
    n_salts = ceil(sqrt("shards"))
    salt = when(
        col("shards") > MAX_UNSALTED_SHARDS, 1 + pmod(xxhash64("shard"), n_salts)
    ).otherwise(0)
    run = struct("excerpt", "anchor", "first", "end", "parts", salt.alias("salt"))
    cross_shard_runs = salted_join(runs, anchor_stats.where("crosses"), "anchor")
    cross_shard_runs = cross_shard_runs.groupBy("shard").agg(
        collect_list(run).alias("crossing")
    )

    binary_texts = texts.select("doc", col("text").cast("binary").alias("data"))
    joined = binary_texts.join(broadcast_if_small(excerpts.drop("runs")), "doc")
    content = substring("data", col("start") + 1, col("n_starts") + window - 1).alias(
        "data"
    )
    excerpt = struct("excerpt", "start", "n_starts", "repeated_row", content)
    shard_excerpts = joined.groupBy("shard").agg(collect_set(excerpt).alias("excerpts"))
    return shard_excerpts.join(prevent_broadcast(cross_shard_runs), "shard", "left")


def _merge_spans(spans: DataFrame, windows: Sequence[int]) -> DataFrame:
    window_spec = Window.partitionBy("doc", "window").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = spans.repartition("doc").withColumn("opens", col("start") > prev_max_end)
    islands = islands.withColumn("island", count_if("opens").over(window_spec)).groupBy(
        "doc", "window", "island"
    )
    merged = islands.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    span_lists = (
        sort_array(collect_list(when(col("window") == window, col("span"))))
        for window in windows
    )
    return merged.groupBy("doc").agg(array(*span_lists).alias("spans"))


def find_repeats_by_window(
    docs: DataFrame,
    windows: Sequence[int],
    shard_bytes: int = 2**19,
    part_windows: int = MERGE_BATCH_SIZE,
) -> DataFrame:
    """Run ``find_repeats`` for several window lengths in one search. ``spans`` holds one list per length, in order.

    ``shard_bytes`` and ``part_windows`` limit per-task memory and do not affect the result.
    """
    min_window = min(windows)
    max_window = max(windows)
    if min_window < 1 or not 0 < shard_bytes <= MAX_BYTES - SLICE_WINDOWS - max_window:
        raise ValueError(
            f"A window must be positive, and with shard_bytes at most {MAX_BYTES - SLICE_WINDOWS}"
        )
    texts = select_keyed_texts(docs).where(octet_length("text") >= min_window)
    excerpts = _build_excerpts(
        _find_shared_runs(texts, min_window), max_window, shard_bytes
    )
    search = partial(search_shards, windows=sorted(set(windows)))
    schema = from_arrow_schema(FINDING_SCHEMA).toDDL()
    findings = map_batches(
        _build_shards(texts, excerpts, max_window, part_windows), search, schema
    )
    for _ in range(2):
        shuffled = findings.repartition("meeting").sortWithinPartitions(
            "meeting", "last_meeting"
        )
        findings = map_batches(shuffled, merge_shards, schema)
    spans = findings.select("window", inline("spans")).join(
        prevent_broadcast(excerpts.select("excerpt", "doc")), "excerpt"
    )
    return materialize(_merge_spans(spans, windows))


def find_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, **limits: int
) -> DataFrame:
    """Return the key (``doc``) and maximal ``spans`` of each text with repeats, as end-exclusive UTF-8 byte ranges.

    A byte is in a span if a window covering it also occurs at another position, in the same text or a different one.
    First occurrences are included, and duplicate rows count as repeats of their text.
    """
    return find_repeats_by_window(docs, [window], **limits).withColumn(
        "spans", col("spans")[0]
    )


def _join_spans(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """Left join the repeats on ``doc``, avoiding a shuffle for nearly all rows that have none."""
    might_match = might_contain_key(repeats.select("doc"))
    return union_by_name(
        [
            rows.where(might_match).join(prevent_broadcast(repeats), "doc", "left"),
            rows.where(~might_match),
        ]
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans as a string, which may not be valid UTF-8."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, octet_length(data))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")


def _align_spans_to_chars(data: Column, spans: Column) -> Column:
    """Expand the spans to UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = [offset + direction * n for n in range(4)]
        is_continuation = [
            substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
            for pos in candidates
        ]
        return coalesce(
            *(
                when(~mid_char, pos)
                for mid_char, pos in zip(is_continuation, candidates, strict=True)
            ),
            offset,
        )

    return transform(
        spans,
        lambda span: struct(
            find_boundary(span.start, -1).alias("start"),
            find_boundary(span.end, 1).alias("end"),
        ),
    )


def _filter_long_spans(
    data: Column, spans: Column, enough_bytes: int, enough_words: int | None
) -> Column:
    """Keep the spans that meet either threshold. Words are split on ASCII whitespace, and partial words count."""

    def meets_threshold(span: Column) -> Column:
        size = span.end - span.start
        if enough_words is None:
            return size >= enough_bytes
        word_count = regexp_count(
            substring(data, span.start + 1, size).cast("string"), lit(r"\S+")
        )
        return (size >= enough_bytes) | (word_count >= enough_words)

    return F.filter(spans, meets_threshold)


def cut_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    passages: PassageThresholds | None = None,
    **limits: int,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``spans`` from ``find_repeats`` and the ``kept`` bytes for each input row.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with duplicate or null IDs
    each use their own spans. A span boundary may split a multibyte character. If ``passages`` thresholds are given, the
    same search also returns the passage spans and the ``text`` without them, as produced by ``remove_repeats``.
    """
    windows = [window, passages.window] if passages else [window]
    joined = _join_spans(
        select_keyed_texts(docs), find_repeats_by_window(docs, windows, **limits)
    )
    text_bytes = col("text").cast("binary")
    spans = [
        coalesce(get("spans", n), array().cast(SPANS_TYPE)) for n in range(len(windows))
    ]
    kept_bytes = let(text_bytes, lambda data: _remove_spans(data, spans[0])).cast(
        "binary"
    )
    columns = {
        "n_bytes": octet_length("text").cast("long"),
        "spans": spans[0],
        "kept": kept_bytes,
    }
    if passages:
        thresholds = passages.enough_bytes, passages.enough_words
        passage_spans = let(
            text_bytes,
            lambda data: _align_spans_to_chars(
                data, _filter_long_spans(data, spans[1], *thresholds)
            ),
        )
        joined = evaluate_once(joined, "passages", passage_spans)
        columns |= {
            "passages": col("passages"),
            "text": let(text_bytes, lambda data: _remove_spans(data, col("passages"))),
        }
    return joined.select("doc.doc_id", *columns.values()).toDF("doc_id", *columns)


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    enough_bytes: int = 0,
    enough_words: int | None = None,
    **limits: int,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document's text, preserving all columns.

    A span is removed if it reaches ``enough_bytes`` (every span does by default) or ``enough_words``. This lets a short
    window detect passages of many short words without also removing every common phrase.

    Partially covered characters are removed entirely, so texts remain valid UTF-8. ``n_chars``, if present, is updated
    for modified texts. Rows reduced to whitespace are dropped. Rows without repeats are unchanged, including those with
    null or blank text.
    """
    joined = _join_spans(select_keyed_rows(docs), find_repeats(docs, window, **limits))
    text_bytes = col("row.text").cast("binary")
    long_spans = let(
        text_bytes,
        lambda data: _filter_long_spans(data, col("spans"), enough_bytes, enough_words),
    )
    joined = evaluate_once(joined, "cuts", when(col("spans").isNotNull(), long_spans))
    remaining_text = let(
        text_bytes,
        lambda data: _remove_spans(data, _align_spans_to_chars(data, col("cuts"))),
    )

    def update_or_drop_row(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
            )
        return when(text.rlike(r"\S"), array(row))

    rows = when(
        array_size("cuts") > 0, let(remaining_text, update_or_drop_row)
    ).otherwise(array("row"))
    return joined.select(inline(rows))
