"""Licence detection by diagonal voting, using only built-in Spark functions.

Each document's word n-grams are hashed and joined to the template n-grams. A hit at document position ``w`` and
template position ``p`` votes for the diagonal ``w - p``. A verbatim copy puts all its votes on one diagonal, while each
inserted or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged before a span is
verified. Only the hits are shuffled, never the document text.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from skerry.llm.corpus import array_literal, select_keyed_texts
from skerry.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from skerry.operators.execution import broadcast_if_small, evaluate_once

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
MIN_VOTES = 2


def _split_words(df: DataFrame) -> DataFrame:
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return evaluate_once(
        df, "words", regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)
    ).drop("text")


def _extract_ngrams(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per word position (``place``) and n-gram ``size``, with its ``hash`` and words (``gram``)."""
    shifted_words = [
        F.slice("words", n + 1, F.size("words")).alias(f"w{n}")
        for n in range(max(sizes))
    ]
    exploded = df.select(
        "*", posexplode(arrays_zip(*shifted_words)).alias("place", "run")
    ).drop("words")
    words = [col(f"run.w{n}") for n in range(max(sizes))]
    hashes = array(*(xxhash64(lit(size), *words[:size]) for size in sizes))
    hashed = exploded.select("*", posexplode(hashes).alias("size", "hash"))
    return hashed.withColumns(
        {"size": get(lit(list(sizes)), "size"), "gram": array(*words)}
    ).drop("run")


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    records = [
        {"number": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    template_array = array_literal(
        records,
        "ARRAY<STRUCT<number: INT, label: STRING, text: STRING, min_score: DOUBLE>>",
    )
    tokenized = _split_words(
        spark.range(1, numPartitions=1).select(inline(template_array))
    ).filter(F.size("words") > 0)
    length_cols = [
        F.size("words").alias("length"),
        least(F.size("words"), lit(ngram_size)).alias("size"),
    ]
    return tokenized.select(
        struct("number", "label", "min_score", *length_cols).alias("template"), "words"
    )


def _collect_diagonal_votes(
    docs: DataFrame, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Collect the template positions (``places``) that vote for each diagonal.

    Hits are compared word by word to rule out hash collisions.
    """
    templates_df = _tokenize_templates(docs.sparkSession, templates, ngram_size)
    sizes = sorted(templates_df.agg(collect_set("template.size")).first()[0]) or [
        ngram_size
    ]
    size = col("template.size")
    length = col("template.length")
    template_ngrams = _extract_ngrams(templates_df, sizes).filter(
        (col("size") == size) & (col("place") + size <= length)
    )
    template_ngrams = template_ngrams.select(
        "hash", "template", "place", F.slice("gram", 1, size).alias("wording")
    )
    doc_ngrams = _extract_ngrams(_split_words(select_keyed_texts(docs)), sizes).select(
        "doc", "hash", "gram", col("place").alias("word")
    )
    hits = doc_ngrams.join(broadcast_if_small(template_ngrams), "hash").filter(
        F.slice("gram", 1, size) == col("wording")
    )
    diagonals = hits.groupBy(
        "doc", "template", (col("word") - col("place")).alias("diagonal")
    )
    votes = diagonals.agg(collect_set("place").alias("places"))
    return votes.filter(F.size("places") >= least(lit(MIN_VOTES), length - size + 1))


def _merge_diagonal_bands(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and collect each band's ``hits`` in document order.

    A new band starts when the gap between diagonals exceeds the number of mismatched words the template allows.
    """
    diagonal_window = Window.partitionBy("doc", "template").orderBy("diagonal")
    max_shift = col("template.length") * (1 - col("template.min_score"))
    with_gap_flag = votes.withColumn(
        "apart", col("diagonal") - lag("diagonal").over(diagonal_window) > max_shift
    )
    bands = with_gap_flag.withColumn(
        "band", count_if("apart").over(diagonal_window)
    ).groupBy("doc", "template", "band")
    hits = transform(
        "places",
        lambda pos: struct((pos + col("diagonal")).alias("word"), pos.alias("place")),
    )
    return bands.agg(sort_array(flatten(collect_list(hits))).alias("hits"))


def _chain_hits(hits: Column, ngram_size: Column) -> Column:
    """Greedily chain the hits that advance in both the document and the template.

    Returns the last hit's positions (``word`` and ``place``) and the number of ``matched`` words.
    """

    def make_state(hit: Column, matched: Column) -> Column:
        return struct(
            hit.word.alias("word"), hit.place.alias("place"), matched.alias("matched")
        )

    def extend_chain(chain: Column, hit: Column) -> Column:
        new_words = least(ngram_size, hit.word - chain.word, hit.place - chain.place)
        return when(
            new_words > 0, make_state(hit, chain.matched + new_words)
        ).otherwise(chain)

    return aggregate(hits, make_state(hits[0], ngram_size), extend_chain)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Find every document span that matches a licence template.

    Returns ``doc`` (the row key), ``template`` (its index), ``label``, ``start_word``, ``end_word`` (exclusive) and
    ``score``: the number of words matched in order, divided by the greater of the template and span lengths.
    Matching ignores ASCII case and punctuation. Spans from duplicate rows are deduplicated.
    """
    size = col("template.size")
    chained = _merge_diagonal_bands(
        _collect_diagonal_votes(docs, templates, ngram_size)
    ).withColumn("chain", _chain_hits(col("hits"), size))
    start = col("hits")[0].word
    end = col("chain.word") + size
    score = col("chain.matched") / greatest("template.length", end - start)
    return chained.filter(score >= col("template.min_score")).select(
        "doc",
        col("template.number").alias("template"),
        "template.label",
        start.cast("long").alias("start_word"),
        end.cast("long").alias("end_word"),
        score.alias("score"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Return one row per input row, summarising the licences that its text names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the templates in ``BASE_PHRASES``.
    ``labels`` and ``score`` (the highest span score) cover all templates. Labels are sorted and comma-separated.
    Documents with no match, including null or empty texts, get null positions, empty labels and a score of 0. Rows
    with duplicate or null ids are each scanned on their own text.
    """
    is_base = col("template").isin(
        [index for index, template in enumerate(templates) if template in BASE_PHRASES]
    )
    base_start = when(is_base, col("start_word"))
    spans = find_license_spans(docs, templates, ngram_size)
    match_summary = spans.groupBy("doc").agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        array_join(sort_array(collect_set(when(is_base, col("label")))), ",").alias(
            "base_labels"
        ),
        array_join(sort_array(collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = select_keyed_texts(docs).select(
        "doc", regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    result = word_counts.join(match_summary, "doc", "left").select(
        "doc.doc_id", "n_words", *match_summary.columns[1:]
    )
    return result.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
