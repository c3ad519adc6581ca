"""Spark session setup, the shared work directory, and helpers for checkpointing, caching and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_SETTING = "spark.checkpoint.dir"

# Defaults for sessions created by this package.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The default batch of 4,096 rows does not fit in memory when each row holds a multi-megabyte body.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # This is effectively the minimum split size for a scan. The 4 MB default holds millions of these rows.
    "spark.sql.files.openCostInBytes": "128k",
    # Without this, a small cached result keeps every shuffle partition and writes one file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep streaming state (the ids already seen) on disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Jobs also accept any other session, in any time zone, and do not modify its config."""
    builder = SparkSession.builder.appName("skerry").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, defaults: Mapping[str, object]) -> SparkSession:
    """Create a new session with the config of ``spark``, falling back to ``defaults`` for unset keys."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting such as ``128m`` in bytes."""
    amount, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def get_work_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster has to name one, because a folder on a
    single machine is lost with that machine.
    """
    sc = spark.sparkContext
    work_dir = spark.conf.get(WORK_DIR_SETTING, None) or sc.getCheckpointDir()
    if not work_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {WORK_DIR_SETTING} to a folder that every executor can reach"
            )
        work_dir = tempfile.mkdtemp(prefix="skerry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir)
    return work_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the work directory."""
    return (
        str(out_dir) if out_dir else f"{get_work_dir(spark)}/skerry-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the work directory, truncating its lineage; the result survives executor loss."""
    get_work_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block, so that several outputs can reuse it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile(
    spark: SparkSession, *actions: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run independent actions concurrently with the ``with`` block, so that a small job does not leave the cluster idle.

    The actions inherit the caller's job group. On exit, wait for all of them and re-raise the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        yield futures
    for future in futures:
        future.result()
