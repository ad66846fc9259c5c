"""Tables stored as numbered folders of files.

Every write goes to a hidden staging folder that is then renamed into place, so partial output is
never visible and two writers can't commit the same number. Nothing is overwritten or deleted.
Like Structured Streaming, this requires a file system with atomic renames.

Columns with a leading underscore are written, but excluded from the table schema.
"""

from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructField, StructType

from jobsieve.folders import Folder
from jobsieve.operators.upsert import change_counts, upsert
from jobsieve.workspace import observe_metrics

SCHEMA_FILE = "_schema.json"
NOTE_FILE = "_note.json"


class NumberedFolders:
    """The published folders ``<label>=<number>`` of one table or export."""

    label = "batch"

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.partition_by = list(partition_by)

    def numbers(self) -> list[int]:
        prefix = f"{self.label}="
        names = [name for name in self.folder.names() if name.startswith(prefix)]
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def last_number(self) -> int:
        """Return the highest published number, or 0 before the first write."""
        return max(self.numbers(), default=0)

    def next_number(self) -> int:
        return self.last_number() + 1

    def part(self, number: int) -> Folder:
        return self.folder / f"{self.label}={number}"

    def has(self, number: int) -> bool:
        return self.part(number).exists()

    def _write_parquet(
        self, df: DataFrame, number: int, metadata: dict | None = None
    ) -> None:
        with self.part(number).publishing() as staging:
            df.write.partitionBy(*self.partition_by).parquet(staging.path)
            visible_fields = [
                field for field in df.schema if not field.name.startswith("_")
            ]
            staging.write_json(SCHEMA_FILE, StructType(visible_fields).jsonValue())
            if metadata is not None:
                staging.write_json(NOTE_FILE, metadata)

    def note(self, number: int) -> dict:
        """Return the metadata committed with ``number``, or an empty dict if there is none."""
        part = self.part(number)
        return part.read_json(NOTE_FILE) if (part / NOTE_FILE).exists() else {}

    def _schema(self, number: int) -> StructType:
        if not self.has(number):
            raise FileNotFoundError(f"{self.part(number).path} hasn't been written")
        return StructType.fromJson(self.part(number).read_json(SCHEMA_FILE))

    def _read_parquet(self, number: int, *hidden_fields: StructField) -> DataFrame:
        schema = StructType([*self._schema(number), *hidden_fields])
        df = self.folder.spark.read.schema(schema).parquet(self.part(number).path)
        return df.select(*schema.names)


class MergeResult(NamedTuple):
    """The merged table as ``stored``, its rows ``with_change`` type, and ``counts`` per type.

    The change type is excluded from the table schema, which keeps the merge idempotent.
    """

    stored: DataFrame
    with_change: DataFrame
    counts: dict[str, int]


class SnapshotTable(NumberedFolders):
    """A table stored as full snapshots; the highest version is the current one."""

    label = "version"
    _changing_version: int | None = None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the current one by default."""
        return self._read_parquet(version or self.last_number())

    def read_or(self, initial: DataFrame) -> DataFrame:
        """Read the table for an update, or return ``initial`` if it was never written.

        Uses optimistic concurrency: the next `write` fails if another job has written since.
        """
        self._changing_version = version = self.last_number()
        return self.read(version) if version else initial

    def write(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the next version and return the stored rows."""
        base_version = (
            self.last_number()
            if self._changing_version is None
            else self._changing_version
        )
        self._write_parquet(df, base_version + 1)
        self._changing_version = None
        return self.read(base_version + 1)

    def merge(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        refresh: Sequence[str] | None = None,
        initial: DataFrame | None = None,
    ) -> MergeResult:
        """`upsert` into the table and publish it. A new table starts as ``initial``, or empty."""
        initial = updates.limit(0) if initial is None else initial
        merged = upsert(
            self.read_or(initial).select(*initial.columns), updates, keys, refresh
        )
        observed_df, observation = observe_metrics(merged, **change_counts())
        version = self._changing_version + 1
        stored = self.write(observed_df.withColumnRenamed("change", "_change"))
        with_change = self._read_parquet(version, StructField("_change", StringType()))
        return MergeResult(
            stored, with_change.withColumnRenamed("_change", "change"), observation.get
        )

    def expirable(self, keep: int) -> list[Folder]:
        """Return the folders that can be deleted without affecting the last ``keep`` versions."""
        return [self.part(version) for version in self.numbers()[:-keep]]


class AppendTable(NumberedFolders):
    """An append-only table written in batches."""

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the given batch, or the whole table by default."""
        if batch is None:
            return self.read_batches(self.numbers()).drop(self.label)
        return self._read_parquet(batch)

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read ``batches`` using the latest one's schema, with their number in column ``batch``."""
        schema = self._schema(max(batches, default=0)).add(self.label, "long")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(self.part(n).path for n in batches)).select(
            *schema.names
        )

    def append(self, df: DataFrame, batch: int, metadata: dict | None = None) -> None:
        """Publish ``df`` as ``batch``; raises if that batch already exists.

        If ``df`` depends on the table's contents, call `next_number` before reading the table.
        The slower of two concurrent jobs then fails instead of appending duplicates.
        """
        self._write_parquet(df, batch, metadata)

    def append_once(self, df: DataFrame, batch: int) -> None:
        """Publish ``df`` as ``batch`` unless that batch already exists."""
        if not self.has(batch):
            self.append(df, batch)

    def unstored(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose unique ``key`` is not in the table yet."""
        return (
            df.join(self.read().select(key), key, "left_anti") if self.numbers() else df
        )

    def append_new(self, df: DataFrame, key: str) -> int:
        """Append only the `unstored` rows, so reruns add no duplicates, and return their count."""
        batch = self.next_number()
        new_df, observation = observe_metrics(self.unstored(df, key), count=count("*"))
        self.append(new_df, batch)
        return observation.get["count"]


class Journal(AppendTable):
    """A write-ahead log: batches are committed first and then applied in commit order."""

    def pending(self, step: str = "done") -> list[int]:
        """Return the batches for which ``step`` has not completed, oldest first."""
        newest_first = reversed(self.numbers())
        marker_file = f"_{step}.json"
        return sorted(
            takewhile(lambda n: not (self.part(n) / marker_file).exists(), newest_first)
        )

    def mark_done(self, batch: int, step: str = "done") -> None:
        """Mark ``step`` as complete, after which its outputs can safely be removed."""
        self.part(batch).write_json(f"_{step}.json", {})
