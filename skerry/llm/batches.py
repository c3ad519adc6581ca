"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skerry.session import get_work_dir
from skerry.sources.files import write_bytes

PACKAGE = Path(__file__).resolve().parents[1]
ARCHIVE = f"{PACKAGE.name}-{uuid.uuid4().hex}.zip"
CHUNK_BYTES = 8 * 2**20
HASH_BASE = 0x9E3779B97F4A7C15

Batches = Iterable[pa.RecordBatch]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    if not PACKAGE.is_dir() or any(path.endswith(ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{get_work_dir(spark)}/{ARCHIVE}"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to each partition as a stream of Arrow batches.

    Python workers are reused across tasks, so unused Arrow memory is released explicitly. The pool would otherwise
    retain it, leaving less for NumPy and the JVM.
    """

    def apply_and_release_memory(batches: Batches) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a function to chunks of rows, each holding at most ``chunk_bytes`` of ``text`` plus one more row."""

    def apply_to_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            for start, end in pairwise(
                run_bounds((np.cumsum(sizes) - sizes) // chunk_bytes)
            ):
                yield from func(batch.slice(start, end - start))

    return map_batches(df, apply_to_chunks, schema)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no key spans two batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        keys = combined[key].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        yield combined.slice(0, last_key_start)
        carryover = [combined.slice(last_key_start)]
    yield from carryover


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end index of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to offsets: zero, followed by the cumulative sums."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash, modulo 2**64, of each sliding window of ``window_size`` unsigned values."""
    powers = np.cumprod(np.full(len(values), HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    inverses = np.cumprod(
        np.full(
            max(len(values) - window_size + 1, 0), pow(HASH_BASE, -1, 2**64), np.uint64
        )
    )
    return (prefix_sums[window_size:] - prefix_sums[:-window_size]) * inverses
