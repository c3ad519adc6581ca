import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from skerry.llm import joins
from skerry.llm.joins import salted_join
from tests.support import rows


@pytest.mark.parametrize("first_id", [0, 5950])
def test_salted_join_spreads_skewed_key_across_partitions_without_losing_rows(
    spark, monkeypatch, first_id
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    skewed_df = session.range(6000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    skewed_df = skewed_df.withColumn("id", when(col("id") >= first_id, col("id")))
    key_counts_df = (
        skewed_df.groupBy("key")
        .count()
        .filter("key != 1")
        .withColumn("label", -col("key"))
    )
    joined_df = salted_join(skewed_df, key_counts_df, "key")
    assert rows(joined_df) == rows(skewed_df.join(key_counts_df.drop("count"), "key"))
    assert (
        max(
            partition_size
            for _, partition_size in rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1000
    )
