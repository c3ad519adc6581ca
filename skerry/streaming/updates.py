"""A merge-on-read sink for streaming aggregations, with an amortized write cost proportional to the batch size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from skerry.operators.execution import broadcast_if_small
from skerry.operators.reshape import empty_table, literal_table
from skerry.operators.versions import get_latest_rows
from skerry.session import cached
from skerry.sources.incremental import AppendTables, PartitionedTable
from skerry.streaming.runner import TriggerConfig, run

COMPACTION_THRESHOLD_PERCENT = 25


class _ChangeLogStats(NamedTuple):
    """Latest ``version``, last compacted version (``folded``), pending rows (``waiting``) and base rows (``stored``)."""

    version: int = 0
    folded: int = 0
    waiting: int = 0
    stored: int = 0


_CHANGE_LOG_STATS_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in _ChangeLogStats._fields
)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one row per non-null ``key``, where newer rows in a change log override the ``base`` table.

    Each batch appends only its changed rows to the log. Once the pending rows exceed ``fold_percent`` of the base table
    they are compacted into it, which bounds write amplification regardless of table size. With a threshold of 0 the
    base table is up to date after every batch, for consumers that read its directory directly.
    """

    base: PartitionedTable
    key: Sequence[str]
    fold_percent: int = COMPACTION_THRESHOLD_PERCENT

    @cached_property
    def _log(self) -> AppendTables:
        schemas = {
            "versions": _CHANGE_LOG_STATS_SCHEMA,
            "rows": f"version BIGINT, {self.base.schema}",
        }
        return AppendTables(
            self.base.spark, f"{self.base.folder}_changes", "versions", schemas
        )

    def _backlog(self) -> _ChangeLogStats:
        return _ChangeLogStats(
            *self._log.read("versions").orderBy(desc("version"), desc("folded")).first()
            or ()
        )

    def _commit(self, stats: _ChangeLogStats, changes_df: DataFrame) -> None:
        stats_df = literal_table(self.base.spark, _CHANGE_LOG_STATS_SCHEMA, [stats])
        self._log.append(
            {
                "versions": stats_df,
                "rows": changes_df.withColumn("version", lit(stats.version)),
            }
        )

    def _changes(self, stats: _ChangeLogStats) -> DataFrame:
        pending_df = self._log.read("rows").filter(
            col("version").between(stats.folded + 1, stats.version)
        )
        return get_latest_rows(pending_df, self.key, "version").drop("version")

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = broadcast_if_small(changes_df.select(*self.key))
        return changes_df.unionByName(
            base_df.join(changed_keys_df, list(self.key), "left_anti")
        )

    def _fold(self, changes_df: DataFrame, version: int) -> None:
        self.base.merge(changes_df, self._overlay)
        compacted_stats = _ChangeLogStats(
            version, folded=version, stored=self.base.read().count()
        )
        self._commit(compacted_stats, empty_table(self.base.spark, self.base.schema))

    def update(self, batch_df: DataFrame) -> None:
        """Upsert a batch of rows with unique keys in one commit. The batch can be replayed after an interruption."""
        with cached(batch_df):
            old_stats = self._backlog()
            row_count = batch_df.count()
            if not row_count:
                return
            new_stats = old_stats._replace(
                version=old_stats.version + 1, waiting=old_stats.waiting + row_count
            )
            needs_compaction = (
                100 * new_stats.waiting > self.fold_percent * new_stats.stored
            )
            # Bypass the change log only if it has no pending rows, since those would shadow this newer batch.
            if needs_compaction and not old_stats.waiting:
                self._fold(batch_df, new_stats.version)
                return
            self._commit(new_stats, batch_df.hint("rebalance"))
        if needs_compaction:
            self._fold(self._changes(new_stats), new_stats.version)

    def fill(
        self, aggregated_df: DataFrame, checkpoint_dir: str, trigger: TriggerConfig
    ) -> None:
        """Upsert a stream aggregated by ``key``. Spark's state store holds the groups and emits those that change."""
        writer = aggregated_df.writeStream.outputMode("update")
        run(
            writer.foreachBatch(lambda batch_df, _: self.update(batch_df)),
            checkpoint_dir,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the base table with any pending changes applied."""
        stats, base_df = self._backlog(), self.base.read()
        return (
            self._overlay(base_df, self._changes(stats)) if stats.waiting else base_df
        )
