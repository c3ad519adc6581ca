"""Checkpoint pipeline stage results so that an interrupted run can resume."""

import hashlib
import inspect
from collections.abc import Callable
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from skerry import __version__
from skerry.sources.files import escape_glob, glob, touch
from skerry.sources.incremental import COMMIT_MARKER


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every file at or under the given paths, without opening any."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def stage_fingerprint(input_fingerprint: str, stage: Callable) -> str:
    """Hash a stage's input fingerprint, its source code (including inline settings) and the package version."""
    return hashlib.sha256(
        f"{input_fingerprint} {__version__} {inspect.getsource(stage)}".encode()
    ).hexdigest()[:32]


def load_or_compute_stage(
    spark: SparkSession,
    directory: str,
    name: str,
    fingerprint: str,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Read the table ``<name>.parquet``, computing and writing it first unless a matching checkpoint exists.

    A table is reused only if it has a commit marker with this fingerprint. Stale or incomplete tables are left in
    place, and new attempts are written to ``<name>.2.parquet`` and so on.
    """
    attempt_glob = f"{escape_glob(f'{directory}/{name}')}.*parquet"
    marker = f"{COMMIT_MARKER}_{fingerprint}"
    if marker_paths := glob(spark, f"{attempt_glob}/{marker}"):
        path = dirname(marker_paths[0])
    else:
        n_attempts = len(glob(spark, attempt_glob))
        path = (
            f"{directory}/{name}.{n_attempts + 1}.parquet"
            if n_attempts
            else f"{directory}/{name}.parquet"
        )
        compute().write.parquet(path)
        touch(spark, f"{path}/{marker}")
    return spark.read.parquet(escape_glob(path))
