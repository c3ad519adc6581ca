"""Assignment of unique station ids across both networks, whose source ids each start at zero.

Traffic stations keep their source id (``saved_id``), so stored hourly data needs no migration. Air station ids count
down from ``AIR_ID_ORIGIN``, far outside the traffic id range, and air readings and responses are remapped on import.
The ``station_ids`` table in the data directory maps every assigned id back to the provider's id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from skerry.operators.execution import broadcast_if_small
from skerry.session import materialize
from skerry.sources.incremental import AppendTables

AIR_ID_ORIGIN = -(10**15)
SAVED_ID_KEY = ["network", "saved_id"]


def _open_id_store(spark: SparkSession, data_dir: str) -> AppendTables:
    return AppendTables(
        spark,
        f"{data_dir}/station_ids",
        "ids",
        {"ids": "id BIGINT, network STRING, saved_id BIGINT"},
    )


def has_assigned_ids(spark: SparkSession, data_dir: str) -> bool:
    """Return whether stations have been imported into the data directory."""
    return bool(_open_id_store(spark, data_dir).loads())


def read_assigned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from ``network`` and ``saved_id`` to the assigned ``id``."""
    return _open_id_store(spark, data_dir).read("ids")


def assign_ids(stations: DataFrame, data_dir: str) -> DataFrame:
    """Assign an id to each new ``(network, saved_id)`` pair and return the full mapping. Existing ids never change."""
    store = _open_id_store(stations.sparkSession, data_dir)
    existing_ids = store.read("ids")
    saved_id = col("saved_id")
    assigned_id = when(col("network") == "air", AIR_ID_ORIGIN - saved_id).otherwise(
        saved_id
    )
    new_ids = materialize(
        stations.select(*SAVED_ID_KEY)
        .distinct()
        .join(existing_ids, SAVED_ID_KEY, "left_anti")
        .withColumn("id", assigned_id)
    )
    if (
        collision := existing_ids.unionByName(new_ids)
        .groupBy("id")
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"Two stations would have the id {collision.id}; import them into a new data folder"
        )
    store.append({"ids": new_ids})
    return store.read("ids")


def remap_air_station_ids(df: DataFrame, data_dir: str) -> DataFrame:
    """Replace the source ``id`` of air readings or responses with the assigned id, assigning one to unknown stations.

    Rows that already have an assigned id, such as responses to requests planned from the data directory, keep it.
    """
    is_air = col("network") == "air"
    source_ids = (
        df.select("id")
        .distinct()
        .join(
            read_assigned_ids(df.sparkSession, data_dir).filter(is_air),
            "id",
            "left_anti",
        )
    )
    id_mapping = assign_ids(
        source_ids.dropna().select(
            lit("air").alias("network"), col("id").alias("saved_id")
        ),
        data_dir,
    )
    lookup = broadcast_if_small(
        id_mapping.filter(is_air).select("saved_id", "id").toDF("id", "_given")
    )
    return (
        df.join(lookup, "id", "left")
        .withColumn("id", coalesce("_given", "id"))
        .select(*df.columns)
    )
