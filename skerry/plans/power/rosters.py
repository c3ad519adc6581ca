"""Parse each country's daily roster of generating units.

Resources and their names can be nested at any depth, which a fixed schema cannot express. Rosters that pass XML
validation are therefore exploded into the relevant tags, and the nesting is reconstructed with running counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    from_xml,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from skerry.functions.instants import utc_date
from skerry.functions.numbers import integers
from skerry.functions.text import fill_unknown
from skerry.sources.documents import XML_ATTRIBUTES, XML_OPAQUE, XML_PREFIX
from skerry.sources.market import (
    ACKNOWLEDGEMENT,
    ROSTER_DOCUMENT,
    validate_market_responses,
)
from skerry.sources.responses import get_latest_usable_responses
from skerry.sources.tables import read_payloads

COUNTRY_DAY_KEY = ["country", "day"]
UNIT_KEY = ["type", "generation_unit"]

# Comments and CDATA also match, with an empty capture group, so that tags inside them are skipped.
_TAG_PATTERN = (
    rf"(?s){XML_OPAQUE}|(</?{XML_PREFIX}RegisteredResource{XML_ATTRIBUTES}>"
    rf"|<{XML_PREFIX}(?:name|productionType){XML_ATTRIBUTES}(?:/>|>(?:[^<]++|{XML_OPAQUE})*+))"
)


def _element_text(tag: Column) -> Column:
    """Extract the text after an opening tag, calling the XML parser only when the text needs decoding."""
    raw = regexp_replace(tag, rf"\A<[^\s/>]++{XML_ATTRIBUTES}/?>", "")
    wrapped = concat(lit("<root><text>"), raw, lit("</text></root>"))
    decoded = from_xml(wrapped, "text STRING", {"ignoreSurroundingSpaces": "false"})[
        "text"
    ]
    return when(raw.rlike(r"[&<\r]"), decoded).otherwise(raw)


def parse_roster_units(payloads: DataFrame) -> DataFrame:
    """Return the distinct units per country-day, using the last name and type among each resource's descendants."""
    rosters = validate_market_responses(
        payloads.filter(col("document_type") == ROSTER_DOCUMENT)
    ).select(
        "payload_id",
        "usable",
        col("area").alias("country"),
        utc_date("period_start").alias("day"),
        when(
            col("root") != ACKNOWLEDGEMENT,
            regexp_extract_all("body", lit(_TAG_PATTERN)),
        ).alias("tags"),
    )
    tags = (
        get_latest_usable_responses(rosters, COUNTRY_DAY_KEY)
        .select(
            *COUNTRY_DAY_KEY,
            posexplode(array_remove("tags", "")).alias("position", "tag"),
        )
        .withColumn("element", regexp_extract("tag", rf"\A<{XML_PREFIX}(\w+)", 1))
    )
    is_start_tag = col("element") == "RegisteredResource"
    is_end_tag = col("tag").startswith("</")
    running_window = Window.partitionBy(*COUNTRY_DAY_KEY).orderBy("position")
    depth = col("depth")

    # Assign each name or type to the most recently opened resource at every enclosing level.
    resource_tags = (
        tags.withColumn(
            "depth",
            count_if(is_start_tag).over(running_window)
            - count_if(is_end_tag).over(running_window),
        )
        .filter(~is_end_tag)
        .withColumn(
            "level", explode(integers(when(is_start_tag, depth).otherwise(1), depth))
        )
        .withColumn(
            "resource",
            count_if(is_start_tag).over(
                Window.partitionBy(*COUNTRY_DAY_KEY, "level").orderBy("position")
            ),
        )
    )
    last_tags = resource_tags.groupBy(*COUNTRY_DAY_KEY, "level", "resource").agg(
        *[
            max_by("tag", when(col("element") == element, col("position"))).alias(name)
            for element, name in {
                "productionType": "type",
                "name": "generation_unit",
            }.items()
        ]
    )
    return (
        last_tags.withColumns({name: _element_text(col(name)) for name in UNIT_KEY})
        .filter(concat_ws("", *UNIT_KEY) != "")
        .select(
            *COUNTRY_DAY_KEY,
            *[fill_unknown(col(name)).alias(name) for name in UNIT_KEY],
        )
        .distinct()
    )


def unit_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the generating units in the latest usable roster for each country and day."""
    return parse_roster_units(read_payloads(spark, data_dir, "power"))
