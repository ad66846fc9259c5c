"""File stream sources (feeds) and base classes for the streaming jobs that read them.

A feed is a directory ``<feed_dir>/<table>`` that receives Parquet files for a landed table.

Late rows must never be dropped, so a watermark could never evict streaming state. Jobs therefore
keep their state in tables, and each micro-batch reads only the part that it can affect.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobsieve.folders import Folder
from jobsieve.sinks.changelog import KeyedTable
from jobsieve.sinks.timeline import TimeSpan, Timeline, materialize_with_span
from jobsieve.sources.schemas import SCHEMAS
from jobsieve.workspace import scratch_scope


def read_feed(
    spark: SparkSession, feed_dir: str, table: str, batch_bytes: int | None
) -> DataFrame:
    """Read a table's feed as a streaming DataFrame with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet((Folder(spark, str(feed_dir)) / table).path)


class StreamJob(ABC):
    """A streaming query that writes its micro-batches to tables under ``out``.

    On restart, Spark replays the interrupted batch from the checkpoint with the same ID and rows.
    `store` commits each batch ID at most once, which gives exactly-once results.
    """

    name: str
    # Maps each source table to the columns that the job reads.
    feeds: ClassVar[dict[str, list[str]]]

    def __init__(self, out: Folder):
        self.out = out

    @abstractmethod
    def transform(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's `feeds`."""

    @abstractmethod
    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write one output micro-batch. Must be idempotent, as a batch may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result written so far. Safe to read while the job is running."""

    def start(
        self, feed_dir: str, every: str | None = None, batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without ``every`` (e.g. '1 minute'), stop once caught up.

        With ``batch_bytes``, a backlog is processed in batches of that size, oldest files first.
        """
        feeds = [
            read_feed(self.out.spark, feed_dir, table, batch_bytes).select(*columns)
            for table, columns in self.feeds.items()
        ]
        return (
            self.transform(*feeds)
            .writeStream.option(
                "checkpointLocation", (self.out / "checkpoints" / self.name).path
            )
            .foreachBatch(self._store_and_tidy)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def arrivals(self, time: str) -> Timeline:
        """Return the state table of distinct rows recorded by `first_arrivals`."""
        return Timeline(self.out / f"{self.name}_arrivals", time)

    def first_arrivals(
        self, df: DataFrame, time: str, batch_id: int
    ) -> tuple[DataFrame, TimeSpan]:
        """Deduplicate within and across batches; return new rows and the batch's ``time`` span.

        Duplicates share a timestamp, so only state from the start of that span onward is read.
        """
        arrivals = self.arrivals(time)
        df, span = materialize_with_span(df, time)
        seen_df = arrivals.read_from(span, timedelta(0), batch_id, like=df)
        arrivals.append_span(df.distinct().subtract(seen_df), batch_id, span)
        return arrivals.read(batch_id), span

    def _store_and_tidy(self, df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.out.spark):
            self.store(df, batch_id)


class KeyedStreamJob(StreamJob):
    """A job that aggregates each micro-batch by key and merges the result into a table."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce raw or already aggregated rows to one row per key, keeping the same columns."""

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.out / self.name, self.combine)

    def result(self) -> DataFrame:
        return self.table.read()
