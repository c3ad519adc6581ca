"""Expose the files in a download directory as DataFrames that jobs can join with their logs and ledgers."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
)

from skerry.functions.text import non_empty, percent_decode
from skerry.operators.execution import prevent_broadcast
from skerry.operators.key_filters import might_contain_key
from skerry.operators.manifest import filter_by_keys
from skerry.operators.numbering import line_position_columns
from skerry.operators.reshape import empty_table
from skerry.session import get_setting_bytes, materialize, clone_session
from skerry.sources.files import glob, list_input_files

FILES_SCHEMA = "file STRING, uri STRING, size BIGINT"
TEXT_SCHEMA = f"{FILES_SCHEMA}, split BIGINT, place BIGINT, text STRING"
# By default, Spark launches one task per listed directory and one per 32 files, however small they are.
LISTING_TASKS_PER_CORE = 2
OPEN_COST_BYTES = 2**17
# Parsed lines are several times larger than the raw text, and each task's output is cached and reread as one block.
TEXT_BYTES_PER_TASK = 2**25
_SCHEME_AND_HOST = r"\A[^/]*+(?://[^/]*+)?+"


def extract_partition_value(file_path: Column | str, key: str) -> Column:
    """Extract the value of the innermost ``<key>=<value>`` directory in a file path, or null if there is none."""
    return percent_decode(
        get(regexp_extract_all(file_path, lit(rf"(?s)\A(?:.*/)?{key}=([^/]*)/")), 0)
    )


@dataclass(frozen=True)
class Folder:
    """Recursively lists and reads the files at or under a path. As usual in Spark, names with a _ or . prefix are hidden.

    A missing directory is treated as empty. The read methods accept rows from ``files`` or ``names`` as
    ``selected_files``, or a predicate on ``uri`` and ``size`` as ``where``, and skip the other files without opening
    them. Each task reads at most about ``task_bytes``, unless a larger file is not splittable. Every call lists the
    directory again. With ``list_once``, ``names``, ``files`` and ``contents`` share a cached listing and do not see
    later changes.
    """

    spark: SparkSession
    path: str
    task_bytes: int = TEXT_BYTES_PER_TASK
    list_once: bool = False

    @cached_property
    def _root(self) -> str | None:
        return next(iter(glob(self.spark, self.path)), None)

    @cached_property
    def _scanner(self) -> SparkSession:
        """A cloned session for file listing and split planning, so the caller's settings stay unchanged."""
        listing_tasks = (
            LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        defaults = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
            "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
        }
        session = clone_session(self.spark, defaults)
        split_size_key = "spark.sql.files.maxPartitionBytes"
        session.conf.set(
            split_size_key,
            min(get_setting_bytes(session, split_size_key), self.task_bytes),
        )
        return session

    def _load(self, **options) -> DataFrame:
        return self._scanner.read.load(self.path, recursiveFileLookup=True, **options)

    @cached_property
    def _first_listing(self) -> DataFrame:
        return self._load(format="binaryFile")

    def _listing(self) -> DataFrame:
        return (
            self._first_listing if self.list_once else self._load(format="binaryFile")
        )

    def _for_caller(self, scan_df: DataFrame, schema: str) -> DataFrame:
        """Rebind a DataFrame to the caller's session."""
        return empty_table(self.spark, schema).unionByName(scan_df)

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the path does not exist."""
        if not self._root:
            raise FileNotFoundError(f"There is nothing at {self.path}")

    def name_of(self, uri: Column | str) -> Column:
        """Return a file's path relative to the directory, or its base name if ``path`` points to the file itself."""
        depth = self._root.split("://", 1)[-1].count("/")
        relative_path = regexp_extract(
            uri, rf"{_SCHEME_AND_HOST}(?:/[^/]*+){{{depth}}}/(.*)", 1
        )
        return percent_decode(
            coalesce(non_empty(relative_path), substring_index(uri, "/", -1))
        )

    def _names_in(self, scan_df: DataFrame) -> DataFrame:
        # Materialize first, or Spark would evaluate projections over the local relation row by row on the driver.
        uris_df = materialize(self._for_caller(list_input_files(scan_df), "uri STRING"))
        return uris_df.select(self.name_of("uri").alias("file"))

    def names(self) -> DataFrame:
        """List only the ``file`` names, avoiding the extra pass that ``files`` needs to get their sizes."""
        return (
            self._names_in(self._listing())
            if self._root
            else empty_table(self.spark, "file STRING")
        )

    def files(self) -> DataFrame:
        """List each ``file`` with its ``uri`` and ``size``, without opening it.

        Spark's readers skip empty files, so those come from the listing alone and have a null ``uri``.
        """
        if not self._root:
            return empty_table(self.spark, FILES_SCHEMA)
        scan_df = self._listing()
        non_empty_df = scan_df.select(
            "_metadata.file_path", "_metadata.file_size"
        ).toDF("uri", "size")
        files_df = self._names_in(scan_df).join(
            prevent_broadcast(non_empty_df.withColumn("file", self.name_of("uri"))),
            "file",
            "left",
        )
        return materialize(self._for_caller(files_df, FILES_SCHEMA).fillna(0))

    def _scan(
        self,
        text_column: str,
        selected_files: DataFrame | None,
        where: Column | None = None,
        **options,
    ) -> DataFrame:
        if not self._root:
            return empty_table(self.spark, TEXT_SCHEMA)
        position_columns = line_position_columns()
        join_key = (
            "uri"
            if selected_files is None or "uri" in selected_files.columns
            else "file"
        )
        scan_df = self._load(**options) if options else self._listing()
        scan_df = scan_df.withColumns(
            {"uri": position_columns.pop("uri"), "size": col("_metadata.file_size")}
        )
        scan_df = scan_df.withColumn("file", self.name_of("uri"))
        scan_df = scan_df if where is None else scan_df.filter(where)
        scan_df = (
            scan_df
            if selected_files is None
            else scan_df.filter(might_contain_key(selected_files.select(join_key)))
        )
        scan_df = scan_df.withColumns(
            {**position_columns, "text": col(text_column).cast("string")}
        )
        text_df = self._for_caller(
            scan_df.select("file", "uri", "size", *position_columns, "text"),
            TEXT_SCHEMA,
        )
        return (
            text_df
            if selected_files is None
            else filter_by_keys(text_df, selected_files.select(join_key))
        )

    def contents(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Read one row per non-empty file, with its raw bytes as ``text``."""
        return self._scan("content", selected_files)

    def texts(
        self, selected_files: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read one row per file, decompressed. Truncated or corrupt files are skipped."""
        return self._scan(
            "value",
            selected_files,
            where,
            format="text",
            wholetext=True,
            ignoreCorruptFiles=True,
        )

    def lines(
        self, selected_files: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read one row per line, with ``line_position_columns`` and any carriage return. Large uncompressed files are split."""
        return self._scan("value", selected_files, where, format="text", lineSep="\n")
