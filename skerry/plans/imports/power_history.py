"""Merging of newly landed responses with historical generation and load exports, whose source XML was not retained."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    floor,
    inline,
    lit,
    row_number,
    struct,
    unix_seconds,
    when,
)

from skerry.functions.instants import SECONDS_PER_DAY
from skerry.functions.numbers import integers
from skerry.functions.text import non_empty
from skerry.operators.execution import broadcast_if_small
from skerry.operators.reshape import pivot_columns, union_by_name
from skerry.plans.power.generation import extract_generation_points
from skerry.plans.power.load import (
    LOAD_COLUMN_BY_PROCESS_TYPE,
    pivot_load_types,
    extract_load_quantities,
)
from skerry.session import cached, meanwhile, resolve_output_dir
from skerry.sources.csv_files import Layout, scan_csv
from skerry.sources.files import paths_overlap
from skerry.sources.inventory import Folder
from skerry.sources.market import (
    ACTUAL_LOAD,
    DAY_AHEAD_LOAD,
    GENERATION,
    REQUEST_KEY,
    has_points,
    is_product,
    explode_market_points,
    parse_market_responses,
)
from skerry.sources.responses import settled_responses
from skerry.sources.sinks import report, save_csv, save_table
from skerry.sources.tables import read_payloads, read_table

GENERATION_TABLE = "generation_history"
LOAD_TABLE = "load_history"
# The saved load export uses its own header names for the two load types.
LOAD_TYPE_HEADERS = {"day_ahead": "DayAhead", "actual": "Actual"}
SAVED_GENERATION_LAYOUT = Layout(
    "bzn STRING, prodtype STRING, timestamp TIMESTAMP, quantity DOUBLE",
    required=["bzn", "prodtype", "timestamp", "quantity"],
    condition=lambda: col("timestamp").isNotNull(),
)
SAVED_LOAD_LAYOUT = Layout(
    "bzn STRING, datetime TIMESTAMP, day_ahead DOUBLE, actual DOUBLE",
    headers={
        load_type: [header, load_type]
        for load_type, header in LOAD_TYPE_HEADERS.items()
    },
    required=["bzn", "datetime"],
    condition=lambda: col("datetime").isNotNull(),
)
SERIES_KEY = ["product", "bzn"]
POINT_KEY = [*SERIES_KEY, "prodtype", "timestamp"]
BLOCK_DAYS = 32


def _union_points(generation: DataFrame, load: DataFrame) -> DataFrame:
    """Union generation and load in long format by ``product``. Null keys become empty strings so equi-joins match."""
    load_points = load.unpivot(
        ["bzn", "datetime"], list(LOAD_TYPE_HEADERS), "product", "quantity"
    ).filter("quantity IS NOT NULL")
    combined = union_by_name(
        [
            generation.withColumn("product", lit("generation")),
            load_points.withColumnRenamed("datetime", "timestamp"),
        ]
    )
    return combined.select(*POINT_KEY, "quantity").fillna("", ["bzn", "prodtype"])


def _block(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / (BLOCK_DAYS * SECONDS_PER_DAY))


def _covered_periods_by_block(responses: DataFrame) -> DataFrame:
    """Collect the ``periods`` of responses with a usable point, per series and time bucket (``block``) they overlap."""
    load_product = coalesce(
        *(
            when(col("process_type") == code, load_type)
            for code, load_type in LOAD_COLUMN_BY_PROCESS_TYPE.items()
        )
    )
    return (
        responses.filter(has_points())
        .select(
            when(is_product(GENERATION), "generation")
            .otherwise(load_product)
            .alias("product"),
            col("area").alias("bzn"),
            struct("period_start", "period_end").alias("period"),
            explode(integers(_block("period_start"), _block("period_end"))).alias(
                "block"
            ),
        )
        .groupBy(*SERIES_KEY, "block")
        .agg(collect_set("period").alias("periods"))
    )


def _flag_covered_points(points: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``answered``, which is true for points within a covered period.

    Joining on the time bucket avoids comparing each point with every period of its zone.
    """
    timestamp = col("timestamp")
    is_covered = exists(
        "periods",
        lambda period: (period.period_start <= timestamp)
        & (timestamp < period.period_end),
    )
    joined = points.withColumn("block", _block("timestamp")).join(
        periods, [*SERIES_KEY, "block"], "left"
    )
    return joined.select(*points.columns, is_covered.eqNullSafe(True).alias("answered"))


def merge_points(saved: DataFrame, new: DataFrame, periods: DataFrame) -> DataFrame:
    """Union saved and new points, setting ``origin`` to ``new``, ``saved`` or ``displaced``.

    A saved point is displaced if it falls within a covered period or a new point has the same key. Only the few new
    points outside every period need a join on the point key, so they can be broadcast to avoid shuffling the history.
    """
    periods = broadcast_if_small(periods)
    uncovered_keys = (
        _flag_covered_points(new, periods)
        .filter("NOT answered")
        .select(*POINT_KEY, lit(True).alias("renewed"))
        .distinct()
    )
    flagged = _flag_covered_points(saved, periods).join(
        broadcast_if_small(uncovered_keys), POINT_KEY, "left"
    )
    origin = when(col("answered") | col("renewed"), "displaced").otherwise("saved")
    return flagged.select(*saved.columns, origin.alias("origin")).unionByName(
        new.withColumn("origin", lit("new"))
    )


def _pivot_load_points(points: DataFrame) -> DataFrame:
    """Pivot load points into quantity and origin columns per load type. Duplicate timestamps keep separate rows."""
    occurrence = row_number().over(
        Window.partitionBy("bzn", "datetime", "product").orderBy("quantity")
    )
    origin_columns = {
        load_type: f"{load_type}_origin" for load_type in LOAD_TYPE_HEADERS
    }
    return (
        points.withColumnRenamed("timestamp", "datetime")
        .repartition("bzn", "datetime")
        .withColumn("copy", occurrence)
        .groupBy("bzn", "datetime", "copy")
        .agg(
            *pivot_columns(
                "product",
                col("quantity"),
                {load_type: load_type for load_type in LOAD_TYPE_HEADERS},
                F.max,
            ),
            *pivot_columns("product", col("origin"), origin_columns, F.max),
        )
        .drop("copy")
    )


def _publish_history(points: DataFrame, out_dir: str) -> DataFrame:
    """Write the generation and load tables and their CSV exports, and return the stored points."""
    points = points.withColumns(
        {name: non_empty(col(name)) for name in ("bzn", "prodtype")}
    )
    is_generation = col("product") == "generation"

    def publish_generation() -> DataFrame:
        table = save_table(
            points.filter(is_generation).drop("product"), out_dir, GENERATION_TABLE
        )
        save_csv(table.drop("origin"), out_dir, GENERATION_TABLE)
        return table

    with meanwhile(points.sparkSession, publish_generation) as (generation_future,):
        load = save_table(
            _pivot_load_points(points.filter(~is_generation)), out_dir, LOAD_TABLE
        )
        save_csv(
            load.select("bzn", "datetime", *LOAD_TYPE_HEADERS).withColumnsRenamed(
                LOAD_TYPE_HEADERS
            ),
            out_dir,
            LOAD_TABLE,
        )
    generation = generation_future.result()
    load_structs = [
        struct(
            lit(load_type).alias("product"),
            col(load_type).alias("quantity"),
            col(f"{load_type}_origin").alias("origin"),
        )
        for load_type in LOAD_TYPE_HEADERS
    ]
    load = load.select(
        "bzn", col("datetime").alias("timestamp"), inline(array(*load_structs))
    )
    combined = union_by_name(
        [
            generation.withColumn("product", lit("generation")),
            load.filter("origin IS NOT NULL"),
        ]
    )
    return combined.select(*POINT_KEY, "quantity", "origin")


def merge_power_history(
    spark: SparkSession,
    generation_export: str,
    load_export: str,
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the saved generation and load CSV exports with the landed responses, and overwrite both history tables.

    A response with a usable point replaces the saved rows for its zone and product within its requested period. The
    source exports are never modified, so an interrupted run loses no data and reruns are idempotent. Malformed lines
    are quarantined. Failed responses are reported, as are the kept, displaced and new row counts per product and zone.
    """
    out_dir, job_name = resolve_output_dir(spark, out_dir), "power_history"
    output_paths = [
        f"{out_dir}/{table}.{extension}"
        for table in (GENERATION_TABLE, LOAD_TABLE)
        for extension in ("parquet", "csv")
    ]
    exports = Folder(spark, generation_export), Folder(spark, load_export)
    for export in exports:
        export.require()
        if any(
            paths_overlap(spark, export.path, output_path)
            for output_path in output_paths
        ):
            raise ValueError(
                f"The outputs would overlap {export.path}; name another output folder"
            )

    load_products = DAY_AHEAD_LOAD, ACTUAL_LOAD
    parsed = parse_market_responses(
        read_payloads(spark, data_dir, "power"), GENERATION, *load_products
    )
    with (
        scan_csv(exports[0], SAVED_GENERATION_LAYOUT) as generation_scan,
        scan_csv(exports[1], SAVED_LOAD_LAYOUT) as load_scan,
        settled_responses(parsed, REQUEST_KEY, out_dir, job_name) as responses,
    ):
        for scan, table in (
            (generation_scan, GENERATION_TABLE),
            (load_scan, LOAD_TABLE),
        ):
            scan.require_headers()
            scan.set_aside(out_dir, f"{table}_exports")
        usable_responses = responses.filter("usable")
        new_points = _union_points(
            extract_generation_points(
                usable_responses.filter(is_product(GENERATION)),
                read_table(spark, data_dir, "lookup_docs"),
            ),
            extract_load_quantities(
                pivot_load_types(
                    explode_market_points(
                        usable_responses.filter(is_product(*load_products))
                    )
                )
            ),
        )
        with cached(new_points):
            merged = merge_points(
                _union_points(generation_scan.records, load_scan.records),
                new_points,
                _covered_periods_by_block(usable_responses),
            )
            counts = pivot_columns(
                "origin",
                lit(1),
                {"saved": "kept", "displaced": "displaced", "new": "new"},
                count,
            )
            with meanwhile(
                spark,
                lambda: report(
                    merged.groupBy(*SERIES_KEY).agg(*counts),
                    out_dir,
                    f"{job_name}_rows",
                ),
            ):
                return _publish_history(
                    merged.filter(col("origin") != "displaced"), out_dir
                )
