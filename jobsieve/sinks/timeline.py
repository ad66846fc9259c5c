"""An append-only table for streaming state, where each batch reads only recent history."""

from datetime import datetime, timedelta
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobsieve.folders import Folder
from jobsieve.functions.times import timestamp_literal
from jobsieve.sinks.tables import AppendTable
from jobsieve.workspace import materialize, observe_metrics


class TimeSpan(NamedTuple):
    """The minimum and maximum timestamps of a dataset. Defaults to an empty span."""

    first: datetime = datetime.max
    last: datetime = datetime.min


def materialize_with_span(df: DataFrame, time: str) -> tuple[DataFrame, TimeSpan]:
    """Materialize ``df`` and compute the span of the ``time`` column in the same pass."""
    df, bounds = observe_metrics(
        df, first=F.min(time).cast("string"), last=F.max(time).cast("string")
    )
    df = materialize(df)
    return df, TimeSpan(
        **{name: datetime.fromisoformat(ts) for name, ts in bounds.get.items() if ts}
    )


class Timeline(AppendTable):
    """An append-only table with batch IDs starting at 0, like streaming micro-batches.

    Each batch's metadata holds the running maximum of ``time``, so reads can skip old batches.
    """

    def __init__(self, folder: Folder, time: str):
        super().__init__(folder)
        self.time = time

    def append_span(self, df: DataFrame, batch_id: int, span: TimeSpan) -> None:
        """Append ``df`` unless ``batch_id`` already exists. All rows must fall within ``span``."""
        if not self.has(batch_id):
            latest = (
                max(span.last, self._latest(batch_id - 1)) if batch_id else span.last
            )
            self.append(df, batch_id, {"latest": latest.isoformat()})

    def read_from(
        self, span: TimeSpan, lookback: timedelta, batch_id: int, like: DataFrame
    ) -> DataFrame:
        """Read rows from batches before ``batch_id``, from ``span.first - lookback`` onward.

        If no batch can contain such rows, return an empty DataFrame with the schema of ``like``.
        """
        newest_first = reversed(range(batch_id))
        recent_ids = [
            *takewhile(lambda n: span.first - self._latest(n) <= lookback, newest_first)
        ]
        if not recent_ids:
            return like.limit(0)
        df = self.read_batches(recent_ids).drop(self.label)
        return df.filter(
            col(self.time) >= timestamp_literal(span.first) - lit(lookback)
        )

    def _latest(self, batch_id: int) -> datetime:
        return datetime.fromisoformat(self.note(batch_id)["latest"])
