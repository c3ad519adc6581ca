"""Hadoop file system helpers for operations that Spark's readers and writers do not cover."""

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, or an empty list if the directory does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def paths_overlap(spark: SparkSession, *paths: str) -> bool:
    """Check whether two paths are equal or one is nested under the other."""
    resolved_paths = (_resolve_hadoop_path(spark, path) for path in paths)
    outer, inner = sorted(
        f"{fs.makeQualified(hadoop_path).toString()}/"
        for fs, hadoop_path in resolved_paths
    )
    return inner.startswith(outer)


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including empty files. The list stays in the JVM."""
    spark = scan_df.sparkSession
    jvm = spark.sparkContext._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    write_bytes(spark, path, b"")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}")
