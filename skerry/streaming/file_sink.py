"""Tables written by a single stream through Spark's built-in file sink, which commits each batch exactly once."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, xxhash64

from skerry.operators.key_filters import might_contain_key
from skerry.operators.manifest import filter_by_keys
from skerry.operators.reshape import conform_to_schema
from skerry.session import materialize
from skerry.sources.files import list_input_files
from skerry.sources.incremental import AppendTables
from skerry.streaming.runner import TriggerConfig, run

# This threshold determines which files an existing archive has copied, so it is part of the storage format.
SMALL_FILE_BYTES = 2**25
MAX_RECENT_FILES = 64


@dataclass(frozen=True)
class SinkTables:
    """Tables stored as ``target=<name>`` partitions of one file sink, so a batch commits to all of them atomically.

    Batch and streaming reads treat the ``sink`` directory as one table and see only committed files, but Spark cannot
    compact those files. Once more than ``MAX_RECENT_FILES`` have accumulated, the small ones are therefore copied into
    an ``archive`` of a few large files, which ``read`` uses instead.
    """

    spark: SparkSession
    folder: str
    schemas: Mapping[str, str]

    @property
    def _archive(self) -> AppendTables:
        schemas = {"files": "name_hash BIGINT, file_name STRING", **self.schemas}
        return AppendTables(self.spark, f"{self.folder}/archive", "files", schemas)

    def _sink(self, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, target STRING").parquet(
            f"{self.folder}/sink"
        )

    def _committed(self, name: str) -> DataFrame:
        rows = self._sink(self.schemas[name]).filter(col("target") == name)
        return rows.select(
            "*",
            "_metadata.file_name",
            (col("_metadata.file_size") < SMALL_FILE_BYTES).alias("small"),
        )

    def _recent_files(self) -> DataFrame:
        sink_files = list_input_files(self._sink("payload_id BIGINT"))
        file_names = sink_files.select(
            substring_index("uri", "/", -1).alias("file_name")
        )
        return materialize(
            file_names.join(self._archive.read("files"), "file_name", "left_anti")
        )

    def _small_rows(self, name: str, files: DataFrame) -> DataFrame:
        return filter_by_keys(
            self._committed(name).filter(col("small") & might_contain_key(files)), files
        )

    def fill(self, rows: DataFrame, pace: TriggerConfig) -> None:
        """Write a stream to the sink. Rows must have the columns of all tables and are routed by ``target``."""
        writer = (
            rows.writeStream.format("parquet")
            .partitionBy("target")
            .option("path", f"{self.folder}/sink")
        )
        run(writer, f"{self.folder}/checkpoint", pace, self.consolidate)

    def consolidate(self) -> None:
        """Compact recent small files into the archive once enough have accumulated. Safe to interrupt at any point."""
        recent_files = self._recent_files()
        if recent_files.count() > MAX_RECENT_FILES:
            tables = {
                name: conform_to_schema(self._small_rows(name, recent_files), schema)
                for name, schema in self.schemas.items()
            }
            tables["files"] = recent_files.select(
                xxhash64("file_name").alias("name_hash"), "file_name"
            )
            self._archive.append(
                {
                    name: rows.hint("rebalance", rows.columns[0])
                    for name, rows in tables.items()
                }
            )

    def read(self, name: str) -> DataFrame:
        """Return the committed rows of one table, retrying if a running stream archives files concurrently."""
        committed = self._committed(name)
        schema = self.schemas[name]
        loads = self._archive.loads()
        if not loads:
            return conform_to_schema(committed, schema)
        unarchived = committed.filter(~col("small")).union(
            self._small_rows(name, self._recent_files())
        )
        rows = self._archive.read(name).union(conform_to_schema(unarchived, schema))
        return rows if self._archive.loads() == loads else self.read(name)
