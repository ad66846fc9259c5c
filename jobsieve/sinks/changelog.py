"""Changelog tables that a stream updates incrementally, without a full rewrite per batch."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from jobsieve.folders import Folder
from jobsieve.sinks.tables import AppendTable
from jobsieve.sinks.timeline import TimeSpan, Timeline


class KeyedTable:
    """A merge-on-read table with one row per key per batch. ``combine`` merges a key's rows.

    Batches are numbered from 0. Every ``compact_every``-th batch stores a full snapshot, which caps
    both the batches a reader merges and the rows per key at ``compact_every``.
    """

    def __init__(
        self,
        folder: Folder,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
    ):
        self.batches = AppendTable(folder)
        self.combine = combine
        self.compact_every = compact_every

    def upsert_once(self, df: DataFrame, batch: int) -> None:
        """Merge ``df`` into the table, unless ``batch`` already exists."""
        if batch and batch % self.compact_every == 0:
            df = df.unionByName(self._parts(batch - 1))
        self.batches.append_once(self.combine(df), batch)

    def read(self) -> DataFrame:
        """Read the table as of its latest batch."""
        return self.combine(self._parts(self.batches.last_number()))

    def _parts(self, batch: int) -> DataFrame:
        since_compaction = range(batch - batch % self.compact_every, batch + 1)
        return self.batches.read_batches(since_compaction).drop("batch")


class RetractionLog:
    """A `Timeline` of inserts (``sign`` 1) and retractions (``sign`` -1)."""

    def __init__(self, folder: Folder, time: str):
        self.changes = Timeline(folder, time)

    def change_once(
        self, added: DataFrame, retracted: DataFrame, batch: int, span: TimeSpan
    ) -> None:
        """Write a batch's changes, unless they exist. No new timestamp may lie beyond ``span``."""
        changes = added.withColumn("sign", lit(1))
        changes = changes.unionByName(retracted.withColumn("sign", lit(-1)))
        self.changes.append_span(changes, batch, span)

    def read(self) -> DataFrame:
        """Read the rows that remain after applying retractions."""
        return _apply_retractions(self.changes.read())

    def read_from(
        self, span: TimeSpan, lookback: timedelta, batch: int, like: DataFrame
    ) -> DataFrame:
        """Read the rows live before ``batch`` and at most ``lookback`` earlier than ``span``."""
        like = like.withColumn("sign", lit(1))
        return _apply_retractions(self.changes.read_from(span, lookback, batch, like))


def _apply_retractions(changes: DataFrame) -> DataFrame:
    net_changes = changes.groupBy(changes.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return net_changes.filter("sign > 0").drop("sign")
