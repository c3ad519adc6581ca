"""Map-side filtering of rows against a table of keys, in bounded memory and without a join."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    flatten,
    floor,
    get,
    lit,
    pmod,
    shiftrightunsigned,
)

from skerry.functions.aggregates import collect_ordered
from skerry.session import materialize

MAX_LISTED_KEYS = 10_000
# The Bloom filter uses 16 bits per key, is built in pages of 64-bit words, and is capped at 32 MB.
KEYS_PER_WORD = 4
WORDS_PER_PAGE = 2**12
MAX_WORDS = 2**22
BITS_PER_PROBE = 4


def _bloom_probe(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask in the Bloom filter. The mask is derived from the hash's high bits."""
    mask = lit(0).cast("bigint")
    for i in range(1, BITS_PER_PROBE + 1):
        bit_index = (shiftrightunsigned(key_hash, 64 - 6 * i) % 64).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    return pmod(key_hash, lit(num_words)).cast("int"), mask


def _in_bloom_filter(hashes: DataFrame, key_hash: Column) -> Column:
    hashes = materialize(hashes)
    num_words = min(ceil(hashes.count() / KEYS_PER_WORD), MAX_WORDS)
    zero_words = hashes.sparkSession.range(num_words).select(
        col("id").alias("word"), lit(0).cast("bigint").alias("bits")
    )
    words = (
        zero_words.union(hashes.select(*_bloom_probe(col("hash"), num_words)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    pages = words.groupBy(floor(col("word") / WORDS_PER_PAGE).alias("page"))
    pages = pages.agg(collect_ordered("word", "bits").alias("words"))
    bloom_filter = materialize(
        pages.agg(flatten(collect_ordered("page", "words")))
    ).scalar()
    word_index, mask = _bloom_probe(key_hash, num_words)
    return get(bloom_filter, word_index).bitwiseAND(mask) == mask


def might_contain_key(keys: DataFrame) -> Column:
    """Return a predicate that matches every row whose key is in ``keys``, with few false positives.

    The predicate references columns with the same names as those of ``keys``. It is never null and gives the same
    result for equal keys. Up to ``MAX_LISTED_KEYS`` keys it is an ``IN`` list of hashes, which also lets Spark prune
    files by path. Above that it is a Bloom filter, with a false positive rate of about 0.5% until it reaches its
    maximum size.
    """
    cast_exprs = (
        f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"
        for field in keys.schema
    )
    hash_expr = f"xxhash64({', '.join(cast_exprs)})"
    hashes = keys.select(expr(hash_expr).alias("hash"))
    hash_rows = hashes.take(MAX_LISTED_KEYS + 1)
    if len(hash_rows) > MAX_LISTED_KEYS:
        return _in_bloom_filter(hashes, expr(hash_expr))
    return (
        expr(f"{hash_expr} IN ({', '.join(f'{row.hash}L' for row in hash_rows)})")
        if hash_rows
        else lit(False)
    )
