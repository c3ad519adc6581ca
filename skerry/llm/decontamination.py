"""Benchmark decontamination by template canonicalisation.

Documents and benchmark items are converted to templates and joined on the hashes of their token windows (n-grams).
Matches on neighbouring diagonals align a span of a document with an item. An alignment counts if it fills the
placeholders consistently, so a question is detected even with different numbers, names and units. Every text is also
tokenized literally, so a verbatim copy is detected regardless of the item's content.

A bounded-size Bloom filter removes most corpus windows before the join and has no false negatives. Document text is
never shuffled.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
)

from skerry.llm.batches import Batches, map_text_chunks, rolling_hashes
from skerry.llm.corpus import (
    select_keyed_rows,
    select_keyed_texts,
    row_key,
    text_or_empty,
)
from skerry.llm.templates import (
    LITERAL,
    NUMBER,
    PLACEHOLDERS,
    Tokenization,
    TemplateBatch,
)
from skerry.operators.execution import broadcast_if_small
from skerry.session import materialize

log = logging.getLogger(__name__)

WINDOW_WORDS, MIN_TEMPLATE_WORDS = 8, 5
CHUNK_BYTES = 4 * 2**20
WINDOWS_PER_BATCH = 2**16
FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 2**29
# Each shift of a window's hash yields one bit index in the Bloom filter.
BLOOM_FILTER_SHIFTS = (3, 33)

# (window hashes, window size, token count of each window's text, is verbatim) -> indices of the selected windows
WindowSelector = Callable[[np.ndarray, int, np.ndarray, bool], np.ndarray]


def _extract_windows(
    batch: pa.RecordBatch, sizes: Sequence[int], select: WindowSelector
) -> Batches:
    """Yield the selected windows that contain a literal word, for each non-redundant tokenization of the texts."""
    templates = TemplateBatch(batch["text"])
    for tokenization in templates.readings():
        if not np.isin(tokenization.kinds, tokenization.news).any():
            continue
        codes = templates.codes(tokenization)
        row_ids = templates.owners[tokenization.places[:-1]]
        text_tokens = np.bincount(row_ids)[row_ids]
        for size in sizes:
            hashes = rolling_hashes(codes, size)
            selected = select(
                hashes, size, text_tokens[: len(hashes)], LITERAL in tokenization.news
            )
            selected = selected[
                (row_ids[selected] == row_ids[selected + size - 1])
                & ((size > 1) | (text_tokens[selected] == 1))
            ]
            for starts in np.split(
                selected, range(WINDOWS_PER_BATCH, len(selected), WINDOWS_PER_BATCH)
            ):
                yield _build_window_batch(
                    batch["key"],
                    templates,
                    tokenization,
                    starts[:, None] + np.arange(size),
                    hashes[starts],
                )


def _build_window_batch(
    keys: pa.Array,
    templates: TemplateBatch,
    tokenization: Tokenization,
    token_indices: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of windows over words ``[place, end)``. ``telling`` means at least half the tokens are literal."""
    literal_counts = (tokenization.kinds[token_indices] == LITERAL).sum(axis=1)
    mask = (literal_counts > 0) & np.isin(
        tokenization.kinds[token_indices], tokenization.news
    ).any(axis=1)
    starts = tokenization.places[token_indices[mask, 0]]
    ends = tokenization.places[token_indices[mask, -1] + 1]
    row_ids = templates.owners[starts]
    columns = {
        "key": keys.take(row_ids),
        "hash": hashes[mask].view(np.int64),
        "size": np.full(len(starts), token_indices.shape[1]),
        "token": token_indices[mask, 0]
        - np.searchsorted(tokenization.places, templates.starts[row_ids]),
        "place": starts - templates.starts[row_ids],
        "end": ends - templates.starts[row_ids],
        "values": templates.values(tokenization, token_indices[mask]),
        "telling": 2 * literal_counts[mask] >= token_indices.shape[1],
        "n_words": np.diff(templates.starts)[row_ids],
        "n_unspaced": templates.unspaced_words[row_ids],
    }
    return pa.record_batch(columns)


def _windows(
    texts: DataFrame, sizes: Sequence[int], select: WindowSelector
) -> DataFrame:
    texts = texts.toDF("key", "text")
    schema = f"""
        key {texts.schema['key'].dataType.simpleString()}, hash BIGINT, size BIGINT, token BIGINT, place BIGINT,
        end BIGINT, values ARRAY<STRING>, telling BOOLEAN, n_words BIGINT, n_unspaced BIGINT
    """
    return map_text_chunks(
        texts,
        partial(_extract_windows, sizes=sizes, select=select),
        schema,
        CHUNK_BYTES,
    )


def _select_item_windows(
    hashes: np.ndarray,
    size: int,
    text_tokens: np.ndarray,
    verbatim: bool,
    window_words: int,
    min_template_words: int,
) -> np.ndarray:
    """Select benchmark item windows, treating a short item as a single window.

    Very short windows are only used verbatim, because with placeholders they would match ordinary text.
    """
    return np.flatnonzero(
        (np.minimum(text_tokens, window_words) == size)
        & (verbatim or size >= min_template_words)
    )


def _select_bloom_matches(
    hashes: np.ndarray,
    size: int,
    text_tokens: np.ndarray,
    verbatim: bool,
    bloom: Broadcast,
) -> np.ndarray:
    candidates = np.arange(len(hashes))
    for shift in BLOOM_FILTER_SHIFTS:
        bit_indices = (hashes[candidates] >> shift).view(np.int64) & (
            64 * len(bloom.value) - 1
        )
        candidates = candidates[
            bloom.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
        ]
    return candidates


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    n_bits = min(
        1 << (FILTER_BITS_PER_WINDOW * (n_windows + 1)).bit_length(), MAX_FILTER_BITS
    )
    bit_indices = array(
        *(shiftrightunsigned("hash", shift) % n_bits for shift in BLOOM_FILTER_SHIFTS)
    )
    bits_by_word = windows.select(explode(bit_indices).alias("bit")).groupBy(
        shiftright("bit", 6).alias("word")
    )
    words = bits_by_word.agg(
        expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits")
    ).toArrow()
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom


def _slot_consistency(substitutions: Column) -> Column:
    """Return one minus the conflict rate among an alignment's distinct slot substitutions.

    A conflict occurs when one item value maps to two document values, or when two of the item's names or units map to
    the same value. Different numbers may map to the same value by coincidence, so that is not a conflict.
    """

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(array_distinct(values))

    non_numeric = F.filter(
        substitutions.found, lambda value: ~value.startswith(PLACEHOLDERS[NUMBER])
    )
    return greatest(
        1
        - (count_duplicates(substitutions.asked) + count_duplicates(non_numeric))
        / greatest(F.size(substitutions), lit(1)),
        lit(0),
    )


def _build_item_windows(
    benchmark: DataFrame, window_words: int, min_template_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the windows of all benchmark items, and the ``item_id`` and ``text`` of items with no windows."""
    items = benchmark.select(
        row_key("item_id").alias("key"), text_or_empty().alias("text")
    ).distinct()
    select = partial(
        _select_item_windows,
        window_words=window_words,
        min_template_words=min(min_template_words, window_words),
    )
    windows = materialize(_windows(items, range(1, window_words + 1), select))
    return windows, items.join(windows, "key", "left_anti").select(
        "key.item_id", "text"
    )


def find_unmatchable_items(benchmark: DataFrame) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items that contain no words and so cannot match any document."""
    return _build_item_windows(benchmark, WINDOW_WORDS, MIN_TEMPLATE_WORDS)[1]


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_template_words: int
) -> DataFrame:
    """Join ``doc`` and ``item`` windows on their hash, adding diagonals and slot substitutions (``fillings``)."""
    item_windows, unmatchable_items = _build_item_windows(
        benchmark, window_words, min_template_words
    )
    if n_unmatchable := unmatchable_items.count():
        log.warning(
            "%d benchmark items have no word and cannot be searched for; see unmatchable_items",
            n_unmatchable,
        )
    counts_by_size = dict(item_windows.groupBy("size").count().collect())
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, sum(counts_by_size.values()))
    )

    doc_windows = _windows(
        select_keyed_texts(docs),
        sorted(counts_by_size),
        partial(_select_bloom_matches, bloom=bloom),
    )
    doc_windows = doc_windows.select("key", "hash", "place", "token", "values").toDF(
        "doc", "hash", "word", "nth", "found"
    )
    matches = doc_windows.join(
        broadcast_if_small(
            item_windows.withColumnsRenamed({"key": "item", "values": "asked"})
        ),
        "hash",
    )
    diagonals = {
        "diagonal": col("word") - col("place"),
        "token_diagonal": col("nth") - col("token"),
    }
    return matches.withColumns({**diagonals, "fillings": arrays_zip("asked", "found")})


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_alignments(matches: DataFrame, window_words: int) -> DataFrame:
    """Merge nearby diagonals into alignments, with matched item positions (``places``) and slot ``fillings``.

    An inserted word or a longer name only shifts a match to a nearby diagonal, so those are evaluated together. In a
    repetitive item a window can match at several positions; the match on the token diagonal with the most slot-bearing
    matches supplies its slot values.
    """
    by_diagonal = Window.partitionBy("doc", "item").orderBy("diagonal")
    diagonal_gap = col("diagonal") - lag("diagonal").over(by_diagonal)
    max_strength = F.max("strength").over(
        Window.partitionBy("doc", "item", "alignment", "place", "hash")
    )
    positions = sequence("place", col("end") - 1)
    return (
        matches.withColumn(
            "opens", diagonal_gap > least(lit(window_words), col("n_words") / 2)
        )
        .withColumn(
            "strength",
            count_if(F.size("asked") > 0).over(
                Window.partitionBy("doc", "item", "token_diagonal")
            ),
        )
        .withColumn("alignment", count_if("opens").over(by_diagonal))
        .withColumn("prevails", col("strength") == max_strength)
        .groupBy("doc", "item", "n_words", "n_unspaced", "alignment")
        .agg(
            F.min("word").alias("first_word"),
            F.max("telling").alias("telling"),
            _collect_array_union(positions).alias("places"),
            _collect_array_union(when(col("prevails"), col("fillings"))).alias(
                "fillings"
            ),
            (
                F.size(_collect_array_union(when(F.size("asked") == 0, positions)))
                == col("n_words")
            ).alias("verbatim"),
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_template_words: int = MIN_TEMPLATE_WORDS,
    enough_words: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.7,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that the document contains.

    An item matches if consistent alignments cover at least ``enough_words`` of its words or, for a short item, a
    fraction of at least ``min_coverage``. The output has ``doc`` (the row key), ``item_id``, ``first_word``,
    ``matched_words``, ``coverage`` and ``reparameterised``, which is true if any slot value differs from the item's.
    Case and punctuation are ignored, and duplicate rows on either side count once.

    A verbatim copy of a whole item is always detected, even if it is entirely numeric. In scripts without spaces, each
    character counts as a word and the word threshold doubles. Items shorter than ``min_template_words`` only match
    verbatim, and single-word items only match an entire text. Items with no words trigger a warning and can be listed
    with ``find_unmatchable_items``.
    """
    alignments = _build_alignments(
        _match_windows(docs, benchmark, window_words, min_template_words), window_words
    )
    is_verbatim = col("verbatim")
    is_consistent = _slot_consistency(col("fillings")) >= min_consistency
    is_reparameterised = ~is_verbatim & exists(
        "fillings", lambda slot: slot.asked != slot.found
    )
    pairs = alignments.filter(is_verbatim | (col("telling") & is_consistent)).groupBy(
        "doc", "item", "n_words", "n_unspaced"
    )
    pairs = pairs.agg(
        F.min("first_word").alias("first_word"),
        F.size(_collect_array_union(col("places"))).cast("long").alias("matched_words"),
        F.max(is_reparameterised).alias("reparameterised"),
    )
    pairs = pairs.withColumn("coverage", col("matched_words") / col("n_words"))
    word_threshold = enough_words * (1 + col("n_unspaced") / col("n_words"))
    leaks = pairs.filter(
        (col("matched_words") >= word_threshold) | (col("coverage") >= min_coverage)
    )
    return leaks.select(
        "doc",
        "item.item_id",
        "first_word",
        "matched_words",
        "coverage",
        "reparameterised",
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a summary of the ``find_leaks`` results for each input row.

    The summary has ``n_items``, the maximum ``matched_words`` and ``coverage``, and whether any leak is
    ``reparameterised``. Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows with
    duplicate or null ids are each evaluated on their own text.
    """
    metric_defaults = {"matched_words": 0, "coverage": 0.0, "reparameterised": False}
    leaks = find_leaks(docs, benchmark, **thresholds).groupBy("doc")
    leaks = leaks.agg(
        count("*").alias("n_items"),
        *(F.max(name).alias(name) for name in metric_defaults),
    )
    flagged = (
        select_keyed_texts(docs)
        .select("doc")
        .join(materialize(leaks), "doc", "left")
        .fillna({"n_items": 0, **metric_defaults})
    )
    return flagged.select(
        "doc.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        *metric_defaults,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all input columns."""
    contaminated_keys = (
        find_leaks(docs, benchmark, **thresholds).select("doc").distinct()
    )
    return (
        select_keyed_rows(docs)
        .join(broadcast_if_small(contaminated_keys), "doc", "left_anti")
        .select("row.*")
    )
