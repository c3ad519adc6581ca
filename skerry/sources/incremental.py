"""Incrementally written Parquet tables that stay consistent when a run is interrupted.

Every write goes to a new directory and becomes visible only once its commit marker exists. Files are never modified or
deleted. Each table assumes a single writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from posixpath import basename, dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64

from skerry.operators.execution import estimate_num_partitions
from skerry.operators.manifest import pending
from skerry.operators.reshape import conform_to_schema, empty_table
from skerry.session import cached, meanwhile
from skerry.sources.files import escape_glob, exists, glob, move, get_total_size, touch
from skerry.sources.segments import (
    COMPRESSION,
    LOAD_COLUMN,
    Segment,
    get_active_segments,
    scan_loads,
    plan_compaction,
    write_compacted,
)
from skerry.sources.sinks import write_csv_export

COMMIT_MARKER = "_COMMITTED"
LOADS_PER_COMPACTION = 16
# Compaction considers only this many of a table's most recent segments.
COMPACTED_SEGMENTS = 128
SERIES_BUCKETS = 4


def _list_committed_segments(spark: SparkSession, folder: str) -> list[Segment]:
    return [
        Segment.at(path) for path in glob(spark, f"{folder}/load=*/{COMMIT_MARKER}")
    ]


def _scan(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


@dataclass(frozen=True)
class StagingArea:
    """Stages files or directories matching the ``entries`` glob for an all-or-nothing commit to a directory.

    Entries are written under ``_staged`` and moved into place once all are complete. ``finish`` resumes an interrupted
    move. Replaced entries go to ``_replaced``, which readers ignore and a retention policy may expire at any time.
    """

    spark: SparkSession
    folder: str
    entries: str

    def finish(self) -> None:
        """Move all committed entries into place."""
        for staging_dir in map(
            dirname, glob(self.spark, f"{self.folder}/_staged/*/{COMMIT_MARKER}")
        ):
            for path in glob(self.spark, f"{escape_glob(staging_dir)}/{self.entries}"):
                relative_path = path.removeprefix(f"{staging_dir}/")
                if exists(self.spark, f"{self.folder}/{relative_path}"):
                    move(
                        self.spark,
                        f"{self.folder}/{relative_path}",
                        f"{staging_dir}/old/entries/{relative_path}",
                    )
                move(self.spark, path, f"{self.folder}/{relative_path}")
            move(
                self.spark,
                staging_dir,
                f"{self.folder}/_replaced/{basename(staging_dir)}",
            )

    @contextmanager
    def write(self) -> Iterator[str]:
        """Yield a new staging directory and commit its entries on successful exit."""
        self.finish()
        path = f"{self.folder}/_staged/{uuid.uuid4().hex}"
        yield path
        touch(self.spark, f"{path}/{COMMIT_MARKER}")
        self.finish()


@dataclass
class _WriterState:
    """Cached writer state: the last load started, and each table's visible and hidden segments."""

    last_load: int
    visible: dict[str, list[Segment]]
    hidden: dict[str, set[Segment]]


@dataclass(frozen=True)
class AppendTables:
    """Append-only tables that commit each ``load=<n>`` directory atomically across all tables.

    ``ledger`` names the table that records the work units in each load. Its marker is written last and commits all
    tables, so a unit is recorded if and only if its rows are in all of them. The ledger's first column is numeric and
    is the sort key of its compacted files. Every ``LOADS_PER_COMPACTION`` loads, small segments are compacted into
    files with a target size of ``file_bytes``.

    A writer lists the directories once and then tracks its own loads, so streaming needs no listing per micro-batch.
    If another writer gets ahead of it, its next load fails because the directory already exists. ``read`` always uses
    a fresh listing.
    """

    spark: SparkSession
    folder: str
    ledger: str
    schemas: Mapping[str, str]
    file_bytes: int = 2**27

    def loads(self) -> set[int]:
        """Return the load IDs covered by committed ledger segments. Compacted ranges may include aborted loads."""
        committed_segments = _list_committed_segments(
            self.spark, f"{self.folder}/{self.ledger}"
        )
        return {
            load_id
            for segment in committed_segments
            for load_id in range(segment.first, segment.last + 1)
        }

    def _folders(self, name: str) -> list[Segment]:
        return [
            Segment.at(path)
            for path in glob(self.spark, f"{self.folder}/{name}/load=*")
        ]

    def _segments(self, name: str) -> list[Segment]:
        load_ids = self.loads()
        uncompacted_segments = [
            segment
            for segment in self._folders(name)
            if segment.first == segment.last and segment.last in load_ids
        ]
        return get_active_segments(
            [
                *uncompacted_segments,
                *_list_committed_segments(self.spark, f"{self.folder}/{name}"),
            ]
        )

    @cached_property
    def _progress(self) -> _WriterState:
        visible = {name: self._segments(name) for name in self.schemas}
        hidden = {
            name: set(self._folders(name)).difference(visible[name])
            for name in self.schemas
        }
        return _WriterState(
            max((segment.last for segment in self._folders("*")), default=0),
            visible,
            hidden,
        )

    @contextmanager
    def _changing(self) -> Iterator[_WriterState]:
        """Yield the cached writer state, and invalidate it on failure to force a fresh listing."""
        try:
            yield self._progress
        except BaseException:
            vars(self).pop("_progress", None)
            raise

    def _rows(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        return _scan(
            self.spark, self.schemas[name], [segment.path for segment in segments]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows. The result is empty before the first load."""
        return self._rows(name, self._segments(name))

    def ledger_for(self, work_df: DataFrame) -> DataFrame:
        """Read the ledger rows within the key range of ``work_df``. The scan skips the rest of the compacted files."""
        ledger_df = self._rows(self.ledger, self._progress.visible[self.ledger])
        key = ledger_df.columns[0]
        return ledger_df.filter(
            col(key).between(*map(lit, work_df.agg(F.min(key), F.max(key)).first()))
        )

    def pending(self, work_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the work units whose keys are not yet in the ledger."""
        return (
            pending(work_df, self.ledger_for(work_df), keys)
            if self._progress.visible[self.ledger]
            else work_df
        )

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append one load to every table. Do nothing if the load has no ledger rows."""
        if tables[self.ledger].isEmpty():
            return
        with self._changing() as state:
            state.last_load += 1
            paths = {
                name: f"{self.folder}/{name}/load={state.last_load}"
                for name in self.schemas
            }

            def write_segment(name: str) -> None:
                conform_to_schema(tables[name], self.schemas[name]).write.parquet(
                    paths[name], compression=COMPRESSION
                )
                state.visible[name].append(Segment.at(paths[name]))

            with meanwhile(
                self.spark,
                *(
                    partial(write_segment, name)
                    for name in paths
                    if name != self.ledger
                ),
            ):
                write_segment(self.ledger)
            touch(self.spark, f"{paths[self.ledger]}/{COMMIT_MARKER}")
        if state.last_load % LOADS_PER_COMPACTION == 0:
            self.compact()

    def compact(self) -> None:
        """Compact each table's small segments, and move the originals and any aborted loads to ``_replaced``.

        The ledger is compacted last, because a compacted ledger no longer shows which loads in its range were aborted.
        """
        with self._changing() as state:
            for name in sorted(self.schemas, key=lambda name: name == self.ledger):
                self._retire(name, state.hidden.pop(name, ()))
                recent_segments = state.visible[name][-COMPACTED_SEGMENTS:]
                sizes = {
                    segment: get_total_size(self.spark, segment.path)
                    for segment in recent_segments
                }
                for group in plan_compaction(sizes, self.file_bytes):
                    path = (
                        f"{self.folder}/{name}/load={group[0].first}-{group[-1].last}"
                    )
                    df = scan_loads(self.spark, self.schemas[name], group)
                    write_compacted(
                        df, sum(map(sizes.get, group)), self.file_bytes, path
                    )
                    touch(self.spark, f"{path}/{COMMIT_MARKER}")
                    state.visible[name] = get_active_segments(
                        [*state.visible[name], Segment.at(path)]
                    )
                    self._retire(name, group)

    def _retire(self, name: str, segments: Iterable[Segment]) -> None:
        replaced_dir = f"{self.folder}/_replaced/{uuid.uuid4().hex}/{name}"
        for segment in segments:
            move(self.spark, segment.path, f"{replaced_dir}/{basename(segment.path)}")

    def export_csv(
        self,
        name: str,
        path: str,
        formatted_columns: Mapping[str, Column] | None = None,
    ) -> None:
        """Incrementally export a table's new loads to a flat CSV directory, applying ``formatted_columns``.

        Files are staged in a hidden directory and moved into place once complete, so no row is exported twice.
        """
        staging_dir = f"{path}/_loads"
        latest_load = max(self.loads(), default=0)
        last_exported_load = max(
            (
                segment.last
                for segment in _list_committed_segments(self.spark, staging_dir)
            ),
            default=-1,
        )
        if latest_load > last_exported_load:
            segments = [
                segment
                for segment in self._segments(name)
                if segment.last > last_exported_load
            ]
            df = scan_loads(self.spark, self.schemas[name], segments)
            df = (
                df.filter(col(LOAD_COLUMN) > last_exported_load)
                if segments and segments[0].first <= last_exported_load
                else df
            )
            write_csv_export(
                df.drop(LOAD_COLUMN).withColumns(dict(formatted_columns or {})),
                f"{staging_dir}/load={latest_load}",
            )
            touch(self.spark, f"{staging_dir}/load={latest_load}/{COMMIT_MARKER}")
        committed_segments = set(_list_committed_segments(self.spark, staging_dir))
        for file in glob(self.spark, f"{staging_dir}/load=*/part-*"):
            if (segment := Segment.at(file)) in committed_segments:
                move(
                    self.spark,
                    file,
                    f"{path}/part-{segment.last:06d}{basename(file).removeprefix('part')}",
                )


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table in ``part=<name>`` directories, updated by overwriting whole partitions.

    Rows are partitioned by ``period``, which must not be null, and by the hash of ``series`` modulo ``buckets``. More
    buckets make small merges cheaper and files smaller. New partitions are committed through a ``StagingArea``, and an
    interrupted commit is completed the next time the table is accessed.
    """

    spark: SparkSession
    folder: str
    schema: str
    period: Column
    series: str
    buckets: int = 1

    def _partition(self) -> Column:
        if self.buckets == 1:
            return self.period.cast("string")
        bucket = pmod(xxhash64(self.series), lit(self.buckets))
        return concat_ws("_", self.period, bucket, lit(f"of_{self.buckets}"))

    @property
    def _staging(self) -> StagingArea:
        return StagingArea(self.spark, self.folder, "part=*")

    def partitions(self) -> dict[str, str]:
        """Return a mapping from partition name to directory path."""
        self._staging.finish()
        partition_paths = {
            unquote(path.rpartition("/part=")[2]): path
            for path in glob(self.spark, f"{self.folder}/part=*")
        }
        if mismatched_counts := {
            int(name.partition("_of_")[2] or 1) for name in partition_paths
        } - {self.buckets}:
            raise ValueError(
                f"{self.folder} was created with {mismatched_counts.pop()} buckets, not {self.buckets}"
            )
        return partition_paths

    def touched_by(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows belong to."""
        return [name for (name,) in rows.select(self._partition()).distinct().collect()]

    def read(self, partition_names: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the named partitions."""
        partition_paths = self.partitions()
        selected_names = (
            partition_paths
            if partition_names is None
            else partition_paths.keys() & set(partition_names)
        )
        return _scan(
            self.spark, self.schema, [partition_paths[name] for name in selected_names]
        )

    def _write(self, partitioned_df: DataFrame) -> None:
        with self._staging.write() as path:
            partitioned_df.write.parquet(
                path, partitionBy="part", compression=COMPRESSION
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions that the rows belong to. Large partitions are written by multiple tasks."""
        self._write(
            conform_to_schema(rows, self.schema)
            .withColumn("part", self._partition())
            .hint("rebalance", "part")
        )

    def _rewrite_touched(
        self, incoming_df: DataFrame, rewrite: Callable[[DataFrame], None]
    ) -> list[str]:
        if not self.partitions():
            rewrite(self.read())
            return list(self.partitions())
        with cached(incoming_df):
            if affected_partitions := self.touched_by(incoming_df):
                rewrite(self.read(affected_partitions))
        return affected_partitions

    def merge(
        self,
        incoming_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Overwrite only the affected partitions with ``combine(existing_df, incoming_df)`` and return their names."""
        return self._rewrite_touched(
            incoming_df,
            lambda existing_df: self.replace(combine(existing_df, incoming_df)),
        )

    def merge_by_key(
        self, incoming_df: DataFrame, key: Sequence[str], *aggregates: Column
    ) -> list[str]:
        """Upsert by key, computing the non-key columns as ``aggregates`` over the existing and incoming rows.

        This needs only one shuffle: each task aggregates and writes a bounded key range that spans few partitions. The
        key must determine the partition.
        """

        def rewrite(existing_df: DataFrame) -> None:
            combined_df = existing_df.union(
                conform_to_schema(incoming_df, self.schema)
            ).withColumn("part", self._partition())
            repartitioned_df = combined_df.repartitionByRange(
                estimate_num_partitions(combined_df), "part", *key
            )
            self._write(
                repartitioned_df.groupBy("part", *key)
                .agg(*aggregates)
                .select(*combined_df.columns)
            )

        return self._rewrite_touched(incoming_df, rewrite)
