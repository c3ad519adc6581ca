"""Queries that run each operator on the full corpus in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    log1p,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    try_divide,
)

from skerry.llm.chat import format_chats
from skerry.llm.corpus import read_corpus, tokenizer_path, text_or_empty
from skerry.llm.decontamination import flag_contamination
from skerry.llm.hard_negatives import mine_hard_negatives
from skerry.llm.lattice import Vocabulary
from skerry.llm.licenses import scan_licenses
from skerry.llm.likelihood import score_likelihood
from skerry.llm.packing import chunk_documents, pack_pieces
from skerry.llm.prefix_trie import build_prefix_trie, describe_nodes
from skerry.llm.repeats import LONG_PASSAGES, cut_repeats
from skerry.llm.sharding import estimate_row_bytes, write_shards
from skerry.llm.simhash import find_near_duplicate_groups
from skerry.session import resolve_output_dir

TOKENIZER, END_ID = "word_bpe_49k.json", 2
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document names or quotes."""
    return scan_licenses(read_corpus(spark, data_dir))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of token ids, each with a CRC-32 checksum for readers to verify."""
    pieces = chunk_documents(docs, tokenizer_path(TOKENIZER, tokenizer_dir), END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 4,096-token sequences."""
    pieces = build_checksummed_pieces(read_corpus(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids")).select(*PIECE_COLUMNS)


def shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 24
) -> DataFrame:
    """Write documents to byte-balanced shards, clustered by writing script and length, and return the manifest.

    Bytes per character is a proxy for the script. Both dimensions are derived from the text, so identical texts are
    split across shards only when needed for balance. Adding a shard moves the boundaries, so ``grown_shard`` is null.
    """
    char_count = length(text_or_empty())
    dimensions = [
        try_divide(octet_length(text_or_empty()), char_count),
        log1p(char_count),
    ]
    sharded_docs = write_shards(
        read_corpus(spark, data_dir),
        f"{resolve_output_dir(spark, out_dir)}/shards",
        dimensions,
        shards,
    )
    return sharded_docs.select(
        "doc_id",
        estimate_row_bytes().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with language models trained on a 90% split. Rows with a null id are held out."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    vocabulary = Vocabulary.load(tokenizer_path(SUBWORD_VOCABULARY, tokenizer_dir))
    return score_likelihood(read_corpus(spark, data_dir), vocabulary, held_out)


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated spans of at least 400 bytes, with a digest of the remainder.

    Passages of over 50 words are often shorter than 400 bytes, so the last columns also report those repeats and the
    ``text`` with them removed as well.
    """
    return cut_repeats(read_corpus(spark, data_dir), passages=LONG_PASSAGES).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_passages"),
        (col("n_bytes") - octet_length("text")).alias("n_passage_bytes"),
        "text",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with altered numbers, names and units."""
    return flag_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def chat_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token ids and loss mask for each conversation."""
    return format_chats(
        read_corpus(spark, data_dir, "conversations"),
        tokenizer_path(CHAT_VOCABULARY, tokenizer_dir),
    )


def prefix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix, how many conversations share it, and the savings from caching it."""
    return describe_nodes(
        build_prefix_trie(read_corpus(spark, data_dir, "conversations"))
    )


def training_triplets(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings, using ids divisible by ``anchor_every`` as anchors."""
    return mine_hard_negatives(
        read_corpus(spark, data_dir, "embeddings"), col("vec_id") % anchor_every == 0
    )
