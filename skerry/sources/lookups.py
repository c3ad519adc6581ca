"""Parse the named documents in ``lookup_docs`` and the listings in ``registry_pages``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from skerry.sources.documents import explode_csv_records, with_parsed_json


def parse_json_document(docs_df: DataFrame, doc_name: str, schema: str) -> DataFrame:
    """Parse the named JSON document into a ``document`` column."""
    return with_parsed_json(
        docs_df.filter(col("doc_name") == doc_name), col("body"), schema
    ).select("document")


def parse_national_cube(
    docs_df: DataFrame, table_id: str, dimensions: Sequence[str]
) -> DataFrame:
    """Parse a CSV cube into string columns, lowercasing the dimension names and renaming ``table_id`` to ``value``."""
    records_df = explode_csv_records(
        docs_df.filter(col("doc_name") == table_id).select("body"),
        [*dimensions, table_id],
    )
    return records_df.toDF(*map(str.lower, dimensions), "value")


def parse_code_table(docs_df: DataFrame, doc_name: str) -> DataFrame:
    """Parse a market code lookup table into ``code``, ``description`` and ``short_name``."""
    schema = "ARRAY<STRUCT<code: STRING, description: STRING, short_name: STRING>>"
    return parse_json_document(docs_df, doc_name, schema).select(inline("document"))


def resolve_codes(
    docs_df: DataFrame, doc_name: str, short_names: Iterable[str]
) -> dict[str, str]:
    """Map a small set of short names to their codes. Raise ``ValueError`` if any is missing from the code table."""
    requested_names = set(short_names)
    matches_df = parse_code_table(docs_df, doc_name).filter(
        col("short_name").isin(*requested_names) & col("code").isNotNull()
    )
    codes = dict(matches_df.select("short_name", "code").collect())
    if unknown_names := sorted(requested_names - codes.keys()):
        raise ValueError(
            f"Unknown short name in {doc_name}: {', '.join(unknown_names)}"
        )
    return codes


def parse_listing_pages(pages_df: DataFrame, feed: str, schema: str) -> DataFrame:
    """Parse one feed's pages into ``page_id`` and ``document``. Malformed pages have a null document."""
    return with_parsed_json(
        pages_df.filter(col("feed") == feed), col("body"), schema
    ).select("page_id", "document")
