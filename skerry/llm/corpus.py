"""Corpus table schemas and column expressions shared by all text operators."""

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve a vocabulary file in ``tokenizer_dir`` or ``$TOKENIZER_DIR``. Executors need it at the same path."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {file_name}, as an argument or in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, file_name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key(id_column: str = "doc_id") -> Column:
    """Build the key for joining results back to their source row: a struct of the id and a hash of the text.

    The key is never null, distinguishes texts that share an id, and is deterministic across partitions and runs.
    """
    return struct(col(id_column), xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's key as ``doc``, along with its ``text``."""
    return docs.select(row_key().alias("doc"), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each row's key as ``doc``, and nest all its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key().alias("doc"), struct("*").alias("row"))


def array_literal(values: list, data_type: str) -> Column:
    """Build a lookup array from a single literal, since ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)
