"""Document likelihood under a unigram subword language model, marginalised over all segmentations.

Subword pieces never span whitespace, so a document's lattice factorises into per-word lattices and the forward
algorithm runs once per distinct word in the corpus. A bounded set of the most frequent words is broadcast for map-side
lookup. The remaining words go through a shuffle join, which is then free of hot keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from skerry.llm.batches import Batches, map_text_chunks, sizes_to_offsets
from skerry.llm.corpus import text_or_empty
from skerry.llm.lattice import Lattice, PieceTrie, Vocabulary
from skerry.operators.execution import prevent_broadcast
from skerry.session import materialize

SMOOTHING = 0.1
LATTICE_BYTES = 2**18
MAX_FREQUENT_WORD_BYTES = 64
# Metrics computed per word and summed per document.
SUM_COLUMNS = ("n_known", "base_score", "score", "vocabulary_score")
SUMS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in SUM_COLUMNS)


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened tokens and per-text token counts. Each text ends with an empty end-of-text token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return tokens.flatten().dictionary_encode(), pc.list_value_length(
        tokens
    ).to_numpy().astype(np.int64)


def _count_tokens(batch: pa.RecordBatch) -> Batches:
    tokens, token_counts = _tokenize(batch["text"])
    codes = tokens.indices.to_numpy()
    held_out = np.repeat(batch["held_out"].to_numpy(zero_copy_only=False), token_counts)
    train_counts = np.bincount(codes[~held_out], minlength=len(tokens.dictionary))
    yield pa.record_batch(
        {"text": tokens.dictionary, "uses": np.bincount(codes), "trained": train_counts}
    )


def _build_lattice(batch: pa.RecordBatch, trie: Broadcast) -> Lattice:
    return Lattice(batch["text"].cast(pa.binary()).to_pylist(), trie.value)


def _expected_piece_counts(
    batch: pa.RecordBatch, trie: Broadcast, probabilities: np.ndarray
) -> Batches:
    counts = _build_lattice(batch, trie).expected_uses(
        probabilities, batch["trained"].to_numpy()
    )
    yield pa.record_batch(
        {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
    )


def _fit_piece_probabilities(
    word_counts: DataFrame, vocabulary: Vocabulary, trie: Broadcast, steps: int
) -> np.ndarray:
    """Fit piece probabilities to the training words with ``steps`` iterations of expectation-maximisation (EM).

    The vocabulary's probabilities serve as both the initial estimate and a prior, whose total pseudocount equals the
    number of pieces.
    """
    probabilities = vocabulary.probabilities
    for _ in range(steps):
        e_step = partial(_expected_piece_counts, trie=trie, probabilities=probabilities)
        piece_counts = map_text_chunks(
            word_counts.filter(col("trained") > 0),
            e_step,
            "piece BIGINT, uses DOUBLE",
            LATTICE_BYTES,
        )
        weights = vocabulary.probabilities * len(vocabulary.pieces)
        for piece, total in piece_counts.groupBy("piece").sum("uses").collect():
            weights[piece] += total
        probabilities = weights / weights.sum()
    return probabilities


def _score_words(
    batch: pa.RecordBatch, trie: Broadcast, models: list[np.ndarray], base_total: float
) -> Batches:
    lattice = _build_lattice(batch, trie)
    train_counts = batch["trained"].to_numpy()
    base_metrics = [
        (train_counts > 0).astype(float),
        np.log10((train_counts + SMOOTHING) / base_total),
    ]
    metrics = dict(
        zip(
            SUM_COLUMNS,
            [*base_metrics, *map(lattice.log10_likelihoods, models)],
            strict=True,
        )
    )
    yield pa.record_batch({"text": batch["text"], "uses": batch["uses"], **metrics})


def _sum_frequent_tokens(batch: pa.RecordBatch, frequent: Broadcast) -> Batches:
    """Sum the metrics of each document's frequent tokens and list its remaining tokens in ``rare``."""
    lookup_table: pa.Table = frequent.value
    tokens, token_counts = _tokenize(batch["text"])
    lookup_indices = (
        pc.index_in(tokens.dictionary, lookup_table["text"])
        .fill_null(-1)
        .to_numpy()[tokens.indices.to_numpy()]
    )
    offsets = sizes_to_offsets(token_counts)
    rare_indices = np.flatnonzero(lookup_indices < 0)
    sums = {
        name: np.add.reduceat(
            np.append(lookup_table[name].to_numpy(), 0)[lookup_indices], offsets[:-1]
        )
        for name in SUM_COLUMNS
    }
    rare_tokens = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, offsets),
        tokens.take(rare_indices).dictionary_decode(),
    )
    doc_columns = {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_tokens": token_counts,
    }
    yield pa.record_batch({**doc_columns, **sums, "rare": rare_tokens})


def _sum_by_text(
    texts: DataFrame, word_scores: DataFrame, frequent: pa.Table
) -> DataFrame:
    sum_frequent = partial(
        _sum_frequent_tokens,
        frequent=texts.sparkSession.sparkContext.broadcast(frequent.combine_chunks()),
    )
    schema = f"doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, {SUMS_SCHEMA}, rare ARRAY<STRING>"
    partial_sums = materialize(
        map_text_chunks(texts, sum_frequent, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_scores = partial_sums.select("row", explode("rare").alias("text")).join(
        prevent_broadcast(word_scores), "text"
    )
    rare_sums = rare_scores.groupBy("row").agg(
        struct(*(F.sum(name).alias(name) for name in SUM_COLUMNS)).alias("rest")
    )
    totals = {
        name: col(name) + coalesce(col("rest")[name], lit(0.0)) for name in SUM_COLUMNS
    }
    return partial_sums.join(rare_sums, "row", "left").withColumns(totals)


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    adapt_steps: int = 1,
    max_frequent_words: int = 2**18,
) -> DataFrame:
    """Score every document using models trained on the rows where ``held_out`` is false.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and three log10 probabilities:

    - ``base_score``, from whole-word training counts with additive smoothing of 0.1;
    - ``score``, from the subword lattice, with piece weights fitted to the training set in ``adapt_steps`` EM steps;
    - ``vocabulary_score``, from the same lattice with the vocabulary's original weights.

    Null or blank text yields only the end-of-text token, and a null ``held_out`` is treated as true. Rows are not
    deduplicated for scoring or training. With no training rows, the two lattice scores are equal.
    ``max_frequent_words`` limits the broadcast size and does not affect the results.
    """
    held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts = docs.select(
        col("doc_id").cast("long"), held_out, text_or_empty().alias("text")
    )
    word_counts = map_text_chunks(
        texts, _count_tokens, "text STRING, uses BIGINT, trained BIGINT"
    ).groupBy("text")
    word_counts = materialize(
        word_counts.agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained"))
    )

    buckets = word_counts.groupBy(floor(8 * log2("uses"))).agg(
        F.max("uses").alias("uses"),
        count("*").alias("words"),
        F.sum("trained").alias("trained"),
        count_if(col("trained") > 0).alias("known"),
    )
    buckets = sorted(buckets.collect(), key=lambda bucket: -bucket.uses)
    train_tokens = sum(bucket.trained for bucket in buckets)
    train_vocab_size = sum(bucket.known for bucket in buckets)
    cutoff_index = np.searchsorted(
        np.cumsum([bucket.words for bucket in buckets]),
        max_frequent_words,
        side="right",
    )
    is_frequent = col("uses") > (
        buckets[cutoff_index].uses if cutoff_index < len(buckets) else 0
    )

    trie = docs.sparkSession.sparkContext.broadcast(PieceTrie(vocabulary.pieces))
    models = [
        _fit_piece_probabilities(word_counts, vocabulary, trie, adapt_steps),
        vocabulary.probabilities,
    ]
    score_batch = partial(
        _score_words,
        trie=trie,
        models=models,
        base_total=train_tokens + SMOOTHING * (train_vocab_size + 1),
    )
    word_scores = materialize(
        map_text_chunks(
            word_counts,
            score_batch,
            f"text STRING, uses BIGINT, {SUMS_SCHEMA}",
            LATTICE_BYTES,
        )
    )
    frequent_words = word_scores.filter(
        is_frequent & (octet_length("text") <= MAX_FREQUENT_WORD_BYTES)
    ).drop("uses")
    return _sum_by_text(
        texts, word_scores.drop("uses"), frequent_words.toArrow()
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        *SUM_COLUMNS[1:],
    )
