"""The market-area dimension and the request plan per bidding zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    format_string,
    inline,
    lit,
    split,
    struct,
    substr,
    try_element_at,
)

from skerry.functions.instants import utc_year
from skerry.functions.numbers import integers
from skerry.functions.text import non_empty
from skerry.session import resolve_output_dir
from skerry.sources.lookups import parse_listing_pages, resolve_codes
from skerry.sources.responses import is_http_ok
from skerry.sources.sinks import save_csv
from skerry.sources.tables import read_table

LISTING_SCHEMA = "ARRAY<STRUCT<code: STRING, description: STRING>>"

# Area type tags used in descriptions: bidding zone, control area and so on.
AREA_KINDS = [
    "BZN",
    "BZA",
    "CTA",
    "MBA",
    "IBA",
    "IPA",
    "LFA",
    "LFB",
    "REG",
    "SCA",
    "SNA",
]

FIRST_YEAR, LAST_YEAR = 2014, 2024

# Products to request, as (document type, process type) short names.
PRODUCTS = (
    ("ActGenType", "Real"),
    ("GenType", "YA"),
    ("GenForecast", "YA"),
    ("SysLoad", "DA"),
    ("SysLoad", "Real"),
)


def parse_areas(pages: DataFrame) -> DataFrame:
    """Return one row per listed area, splitting descriptions such as ``BZN|X1, CTA|X, Xland (X)`` into columns."""
    entries = parse_listing_pages(pages, "area", LISTING_SCHEMA).select(
        inline("document")
    )
    tokens = split(non_empty(col("description")), ", ")

    def last_matching_token(pattern: str) -> Column:
        return try_element_at(
            F.filter(tokens, lambda token: token.rlike(pattern)), lit(-1)
        )

    return entries.select(
        "code",
        last_matching_token(r"\A[^|]*\z").alias("countryarea"),
        *[
            substr(last_matching_token(rf"\A{kind}\|"), lit(len(kind) + 2)).alias(
                kind.lower()
            )
            for kind in AREA_KINDS
        ],
    )


def area_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the market-area dimension, with one column per area type."""
    return save_csv(
        parse_areas(read_table(spark, data_dir, "registry_pages")),
        resolve_output_dir(spark, out_dir),
        "area_codes",
    )


def power_request_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    zones: Sequence[str] = (),
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    products: Sequence[tuple[str, str]] = PRODUCTS,
) -> DataFrame:
    """List one request per bidding zone, product and year, with the number of successful responses landed for it.

    ``zones`` restricts the plan to the given zones. A zone missing from the area table raises ``ValueError``.
    """
    bidding_zones = parse_areas(read_table(spark, data_dir, "registry_pages")).filter(
        col("bzn").isNotNull()
    )
    if zones:
        bidding_zones = bidding_zones.filter(col("bzn").isin(*zones))
        if unknown_zones := set(zones) - set(
            bidding_zones.agg(collect_set("bzn")).first()[0]
        ):
            raise ValueError(
                f"Unknown bidding zone: {', '.join(sorted(unknown_zones))}"
            )
    lookup_docs = read_table(spark, data_dir, "lookup_docs")
    document_codes = resolve_codes(
        lookup_docs, "document_types", (document for document, _ in products)
    )
    process_codes = resolve_codes(
        lookup_docs, "process_types", (process for _, process in products)
    )
    product_structs = [
        struct(
            lit(document_codes[document]).alias("document_type"),
            lit(process_codes[process]).alias("process_type"),
        )
        for document, process in products
    ]
    requests = (
        bidding_zones.groupBy("bzn")
        .agg(F.min("code").alias("area_code"))
        .select("*", inline(array(*product_structs)))
        .withColumn("year", explode(integers(lit(first_year), lit(last_year))))
    )
    response_counts = (
        read_table(spark, data_dir, "power_payloads")
        .filter(is_http_ok())
        .groupBy(
            col("area").alias("bzn"),
            "document_type",
            "process_type",
            utc_year("period_start").alias("year"),
        )
        .agg(count_distinct("payload_id").alias("responses"))
    )
    return requests.join(
        response_counts, ["bzn", "document_type", "process_type", "year"], "left"
    ).select(
        *requests.columns,
        format_string("%04d01010000", "year").alias("period_start"),
        format_string("%04d01010000", col("year") + 1).alias("period_end"),
        coalesce("responses", lit(0)).alias("responses"),
    )
