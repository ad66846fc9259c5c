"""A keyed table with row expiry, partitioned by day so that updates rewrite only affected days."""

from datetime import datetime
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from jobsieve.folders import Folder
from jobsieve.functions.times import to_calendar_date, timestamp_literal
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.workspace import create_empty_df

UNDATED_PARTITION = "none"


class _DayPartition(NamedTuple):
    """The partition that ``version`` wrote for ``day``, excluding rows before ``cutoff``."""

    cutoff: str
    version: int
    day: str


def not_expired(time: str, cutoff: datetime) -> Column:
    """Return whether column ``time`` is at or after the cutoff; null timestamps never expire."""
    return col(time).isNull() | (col(time) >= timestamp_literal(cutoff))


class ExpiringTable(SnapshotTable):
    """Each version stores its new rows partitioned by day, plus a manifest of retained partitions.

    Expiry only updates the manifest. A partition is rewritten only if one of its keys is replaced.
    """

    def __init__(self, folder: Folder, key: str, time: str):
        super().__init__(folder, ["_day"])
        self.key, self.time = key, time

    def read(self, version: int | None = None) -> DataFrame:
        version = version or self.last_number()
        return self._read_days(version, self._days(version)).drop("_version", "_day")

    def write(self, df: DataFrame) -> DataFrame:
        return super().write(self._by_day(df))

    def change(
        self, initial: DataFrame, cutoff: datetime, updates: DataFrame | None = None
    ) -> None:
        """Expire rows older than ``cutoff``, then upsert ``updates`` by key.

        A new table starts as ``initial``. The operation is idempotent.
        """
        version, retained = self.last_number(), []
        output_df = initial.filter(not_expired(self.time, cutoff))
        if version:
            first_day = cutoff.date().isoformat()
            output_df = initial.limit(0)
            retained = [p for p in self._days(version) if p.day >= first_day]
            retained = [
                p._replace(cutoff=max(p.cutoff, cutoff.isoformat())) for p in retained
            ]
        if updates is not None:
            if affected := self._days_holding(updates, version, retained):
                retained = [p for p in retained if p not in affected]
                output_df = self._read_days(version, affected)
            output_df = output_df.join(updates, self.key, "left_anti").select(
                initial.columns
            )
            output_df = output_df.union(updates.select(initial.columns))
        self._write_parquet(self._by_day(output_df), version + 1, {"kept": retained})

    def expirable(self, keep: int) -> list[Folder]:
        referenced = {
            p.version for version in self.numbers()[-keep:] for p in self._days(version)
        }
        return [
            self.part(version)
            for version in self.numbers()[:-keep]
            if version not in referenced
        ]

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Add the partition column. Values sort chronologically, with `UNDATED_PARTITION` last."""
        day = to_calendar_date(self.time)
        partition_value = when(
            year(day).between(1, 9999), day.cast("string")
        ).otherwise(UNDATED_PARTITION)
        return df.withColumn("_day", partition_value)

    def _days(self, version: int) -> list[_DayPartition]:
        partition_dirs = [
            name for name in self.part(version).names() if name.startswith("_day=")
        ]
        retained = [
            _DayPartition(*entry) for entry in self.note(version).get("kept", [])
        ]
        return retained + [
            _DayPartition("", version, name.removeprefix("_day="))
            for name in partition_dirs
        ]

    def _days_holding(
        self, updates: DataFrame, version: int, partitions: list[_DayPartition]
    ) -> list[_DayPartition]:
        if not partitions:
            return []
        matched_df = self._read_days(version, partitions).join(
            updates, self.key, "left_semi"
        )
        affected = set(
            matched_df.select("_version", "_day").distinct().take(len(partitions))
        )
        return [p for p in partitions if (p.version, p.day) in affected]

    def _read_days(self, version: int, partitions: list[_DayPartition]) -> DataFrame:
        spark = self.folder.spark
        schema = self._schema(version).add(self.label, "long").add("_day", "string")
        dfs = [create_empty_df(spark, schema)]
        for cutoff, group in groupby(sorted(partitions), key=lambda p: p.cutoff):
            paths = [(self.part(p.version) / f"_day={p.day}").path for p in group]
            df = (
                spark.read.schema(schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
            if cutoff:
                df = df.filter(not_expired(self.time, datetime.fromisoformat(cutoff)))
            dfs.append(df)
        return reduce(DataFrame.unionByName, dfs).withColumnRenamed(
            self.label, "_version"
        )
