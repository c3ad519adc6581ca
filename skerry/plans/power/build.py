"""Full load of the zonal tables, their revision history, and reconciliation against per-unit generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    regexp_replace,
    row_number,
    when,
)

from skerry.functions.instants import utc_month, utc_year
from skerry.functions.text import UNKNOWN, fill_unknown
from skerry.operators.manifest import filter_by_keys
from skerry.operators.reshape import union_by_name
from skerry.operators.versions import get_max_per_timestamp
from skerry.plans.power.areas import (
    FIRST_YEAR,
    LAST_YEAR,
    area_codes,
    power_request_plan,
)
from skerry.plans.power.generation import extract_generation_points, generation_hourly
from skerry.plans.power.load import LOAD_COLUMN_BY_PROCESS_TYPE, publish_load
from skerry.plans.power.rosters import UNIT_KEY
from skerry.plans.power.units import melt_frames, validate_frames
from skerry.session import materialize, resolve_output_dir
from skerry.sources import market
from skerry.sources.lookups import parse_code_table
from skerry.sources.market import (
    REQUEST_KEY,
    is_product,
    explode_market_points,
    parse_market_responses,
)
from skerry.sources.responses import settled_responses
from skerry.sources.sinks import publish_table, report, save_table
from skerry.sources.tables import read_payloads, read_table

ZONE_PRODUCT_KEY = ["bzn", "document_type", "process_type"]
PLAN_KEY = [*ZONE_PRODUCT_KEY, "year"]
POINT_KEY = [*ZONE_PRODUCT_KEY, "psrtype", "timestamp"]
TABLES_BY_TYPE = {
    market.GENERATION: "generation_by_type",
    market.CAPACITY: "installed_capacity",
    market.FORECAST: "generation_forecast",
}
LOAD_PRODUCTS = (market.DAY_AHEAD_LOAD, market.ACTUAL_LOAD)
# Unit label suffix that marks a column as consumption rather than generation.
CONSUMPTION = "Actual Consumption"


def _publish_products(
    responses: DataFrame, lookup_docs: DataFrame, out_dir: str
) -> DataFrame:
    """Write the four product tables and return each row's ``time`` and ``quantity`` with its zone and product."""
    product_dfs = {}
    for product, name in TABLES_BY_TYPE.items():
        table = publish_table(
            extract_generation_points(
                responses.filter(is_product(product)), lookup_docs
            ),
            out_dir,
            name,
        )
        product_dfs[product] = table.select("timestamp", "quantity", "bzn")
    load = publish_load(
        explode_market_points(responses.filter(is_product(*LOAD_PRODUCTS))), out_dir
    )
    product_dfs |= {
        product: load.select(
            "datetime", LOAD_COLUMN_BY_PROCESS_TYPE[product[1]], "bzn"
        ).dropna()
        for product in LOAD_PRODUCTS
    }
    labelled_dfs = (
        table.select("*", *map(lit, product)) for product, table in product_dfs.items()
    )
    return union_by_name(
        table.toDF("time", "quantity", *ZONE_PRODUCT_KEY) for table in labelled_dfs
    )


def power_full_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    zones: Sequence[str] = (),
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Write the area, generation, capacity, forecast and load tables for the planned requests and return a summary.

    Each response body is parsed once for all tables. Failed responses, unplanned responses and planned years without a
    usable point are reported.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    job_name = "power_full_load"
    plan = power_request_plan(
        spark, data_dir, zones=zones, first_year=first_year, last_year=last_year
    )
    plan = materialize(plan.select(*PLAN_KEY))
    area_codes(spark, data_dir, out_dir)
    key_cols = {"bzn": col("area"), "year": utc_year("period_start")}
    payloads = read_payloads(spark, data_dir, "power").withColumns(key_cols)
    unplanned = (
        payloads.join(plan, PLAN_KEY, "left_anti")
        .select("payload_id", *REQUEST_KEY)
        .distinct()
    )
    report(unplanned, out_dir, f"{job_name}_unplanned_responses")

    with settled_responses(
        parse_market_responses(filter_by_keys(payloads, plan)),
        REQUEST_KEY,
        out_dir,
        job_name,
    ) as responses:
        usable_responses = responses.filter("usable")
        published_rows = _publish_products(
            usable_responses, read_table(spark, data_dir, "lookup_docs"), out_dir
        )
        answered_counts = materialize(
            usable_responses.groupBy(*ZONE_PRODUCT_KEY).agg(
                count_distinct("year").alias("answered_years")
            )
        )
        keys_with_points = (
            explode_market_points(usable_responses)
            .withColumns(key_cols)
            .select(*PLAN_KEY)
            .distinct()
        )
        report(
            plan.join(keys_with_points, PLAN_KEY, "left_anti"),
            out_dir,
            f"{job_name}_years_without_points",
        )
    output_stats = published_rows.groupBy(*ZONE_PRODUCT_KEY).agg(
        count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        avg("quantity").alias("mean_quantity"),
    )
    planned_counts = plan.groupBy(*ZONE_PRODUCT_KEY).agg(
        count("*").alias("planned_years")
    )
    summary = planned_counts.join(answered_counts, ZONE_PRODUCT_KEY, "left").join(
        output_stats, ZONE_PRODUCT_KEY, "left"
    )
    return summary.fillna(0, ["answered_years", "row_count"])


def power_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each market value, with ``valid_from`` and ``valid_to`` for every version.

    If a response has several quantities for a point, the maximum is used. A value that differs from the previous one
    starts a new version, and ``responses`` counts the responses that introduced or confirmed that version.
    """
    payloads = read_payloads(spark, data_dir, "power").filter(
        col("document_type") != market.ROSTER_DOCUMENT
    )
    points = explode_market_points(
        parse_market_responses(payloads).filter("usable"), "fetched_at"
    )
    points = points.withColumns(
        {"bzn": col("area"), "psrtype": fill_unknown(col("psrtype"))}
    )
    values = points.groupBy(*POINT_KEY, "payload_id", "fetched_at").agg(
        F.max("quantity").alias("quantity")
    )
    point_window = Window.partitionBy(*POINT_KEY).orderBy("payload_id")
    version_starts = values.withColumns(
        {
            "before": lag("quantity").over(point_window),
            "nth": row_number().over(point_window),
            "all": count("*").over(Window.partitionBy(*POINT_KEY)),
        }
    ).filter(~col("quantity").eqNullSafe(col("before")))
    versions = version_starts.select(
        *POINT_KEY,
        row_number().over(point_window).alias("version"),
        "quantity",
        "payload_id",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(point_window).alias("valid_to"),
        (coalesce(lead("nth").over(point_window), col("all") + 1) - col("nth")).alias(
            "responses"
        ),
    )
    return save_table(
        versions, resolve_output_dir(spark, out_dir), "power_revision_history"
    )


def unit_zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of zonal generation covered by per-unit data, by country, production type and month."""
    unit_rows = melt_frames(validate_frames(read_table(spark, data_dir, "unit_frames")))
    unit_rows = unit_rows.filter(
        col("generation_mw").isNotNull() & ~col("generation_unit").endswith(CONSUMPTION)
    )
    type_lookup = parse_code_table(
        read_table(spark, data_dir, "lookup_docs"), "production_types"
    )
    type_lookup = type_lookup.groupBy(col("description").alias("type")).agg(
        F.min("short_name").alias("prodtype")
    )
    unit_generation = (
        get_max_per_timestamp(
            unit_rows, ["country", *UNIT_KEY], "datetime", "generation_mw"
        )
        .join(type_lookup, "type", "left")
        .select(
            "country", coalesce("prodtype", lit(UNKNOWN)), "datetime", "generation_mw"
        )
        .toDF("country", "prodtype", "hour", "unit_mw")
    )
    zone_generation = generation_hourly(spark, data_dir).withColumn(
        "country", regexp_replace("bzn", r"\d+\z", "")
    )
    hourly = union_by_name([unit_generation, zone_generation]).groupBy(
        "country", "prodtype", "hour"
    )
    hourly = hourly.agg(F.sum("unit_mw").alias("unit"), F.sum("mw").alias("zone"))
    is_matched = col("unit").isNotNull() & col("zone").isNotNull()
    monthly = hourly.groupBy(
        "country", "prodtype", utc_month("hour").alias("month")
    ).agg(
        count_if(is_matched).alias("matched_hours"),
        count_if(isnull("zone")).alias("unit_only_hours"),
        count_if(isnull("unit")).alias("zone_only_hours"),
        F.sum(when(is_matched, col("unit"))).alias("unit_mwh"),
        F.sum(when(is_matched, col("zone"))).alias("zone_mwh"),
    )
    return monthly.withColumn(
        "unit_share", when(col("zone_mwh") > 0, col("unit_mwh") / col("zone_mwh"))
    )
