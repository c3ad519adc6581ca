"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All stages but the last preserve the input columns, whatever their names. Empty input gives empty
output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skerry.llm.corpus import read_corpus
from skerry.llm.decontamination import drop_contaminated
from skerry.llm.packing import pack_pieces
from skerry.llm.quality_rules import drop_low_quality
from skerry.llm.queries import PIECE_COLUMNS, build_checksummed_pieces
from skerry.llm.repeats import remove_repeats
from skerry.llm.simhash import drop_near_duplicates
from skerry.llm.stages import (
    files_fingerprint,
    stage_fingerprint,
    load_or_compute_stage,
)
from skerry.session import resolve_output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, ordering null ids last."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 51 words or 400 bytes, and drop texts that consist of such passages.

    The window fits within 51 three-letter words, the shortest mean word length that the quality rules accept. Null and
    short texts are kept.
    """
    return remove_repeats(docs, window=200, enough_bytes=400, enough_words=51)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its sequence position and token ids.

    Null text is treated as empty.
    """
    return pack_pieces(build_checksummed_pieces(docs)).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", passage_dedup),
    ("benchmark_decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each result to a table in the output directory, and return the last one.

    A rerun with the same output directory reuses completed stages whose input files and settings are unchanged, and
    recomputes the rest.
    """
    docs = read_corpus(spark, sf_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    fingerprint = files_fingerprint(
        spark, f"{sf_dir}/documents.parquet", f"{sf_dir}/benchmark.parquet"
    )
    for name, stage in STAGES:
        fingerprint = stage_fingerprint(fingerprint, stage)
        docs = load_or_compute_stage(
            spark, output_dir, name, fingerprint, partial(stage, spark, docs, sf_dir)
        )
    return docs
