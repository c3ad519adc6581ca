"""Helpers for running streaming queries over the files of a landing table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skerry.sources.tables import SCHEMAS

# By default Spark ignores files more than a week older than the newest one, which could skip a copied backfill.
MAX_FILE_AGE = "36500d"
MAINTENANCE_INTERVAL_SECONDS = 600


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate-limit settings for a streaming query.

    ``max_files`` caps the files per micro-batch. With a ``poll`` interval such as ``"5 minutes"`` the query runs until
    it is stopped; without one it terminates once all available files have been processed.
    """

    max_files: int = 10_000
    poll: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a landing table as a stream with its declared schema."""
    # Braces turn the path into a glob, which matches the table whether it is a single file or a directory.
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(maxFilesPerTrigger=trigger_config.max_files, maxFileAge=MAX_FILE_AGE)
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )


def run(
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_config: TriggerConfig,
    run_maintenance: Callable[[], object] = lambda: None,
) -> None:
    """Run a streaming query until it terminates, calling ``run_maintenance`` periodically and once more at the end."""
    trigger_options = (
        {"processingTime": trigger_config.poll}
        if trigger_config.poll
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options)
        .start()
    )
    try:
        while not query.awaitTermination(MAINTENANCE_INTERVAL_SECONDS):
            run_maintenance()
    finally:
        query.stop()
    run_maintenance()


def run_foreach_batch(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_dir: str,
    process_batch: Callable[[DataFrame], object],
    trigger_config: TriggerConfig,
    condition: Column | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of new files, checkpointing under ``job_dir``.

    An interrupted batch is replayed after a restart, so ``process_batch`` must be idempotent.
    """
    stream_df = read_table_stream(spark, data_dir, table, trigger_config)
    filtered_df = stream_df if condition is None else stream_df.filter(condition)
    run(
        filtered_df.writeStream.foreachBatch(lambda batch, _: process_batch(batch)),
        f"{job_dir}/progress",
        trigger_config,
    )
