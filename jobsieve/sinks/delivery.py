"""Send rows from the executors to the backend's database or bulk endpoint.

Spark's JDBC writer can only append, and fails the job on one bad row. Here each batch is an
upsert, so tasks are safe to retry, and a rejected batch is retried row by row.
"""

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Serialize the senders with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sends records as one unit and returns the rejection reason, or None on success. Errors not
# caused by the records are raised, which fails the task and makes Spark retry it.
Send = Callable[[list[dict]], str | None]

MAX_ERROR_LENGTH = 200

# Per dialect: the parameter placeholder, the conflict clause and the column assignment template.
DIALECTS = {
    "mysql": ("%s", "ON DUPLICATE KEY UPDATE", "{0} = VALUES({0})"),
    "postgresql": ("%s", "ON CONFLICT ({keys}) DO UPDATE SET", "{0} = excluded.{0}"),
    "sqlite": ("?", "ON CONFLICT ({keys}) DO UPDATE SET", "{0} = excluded.{0}"),
}

# Errors treated as rejections: DB-API exceptions, and HTTP statuses for a record and for a batch.
REJECTION_ERRORS = {"IntegrityError", "DataError"}
RECORD_REJECTION_CODES = {400, 409, 422}
BATCH_REJECTION_CODES = RECORD_REJECTION_CODES | {404, 405, 413}


@dataclass(frozen=True)
class DatabaseTable:
    """A DB-API table accessed via ``connect``; conflicts on ``keys`` update ``refresh`` columns."""

    connect: Callable[[], object]
    name: str
    keys: Sequence[str]
    refresh: Sequence[str]
    dialect: str = "mysql"

    def statement(self, columns: Sequence[str]) -> str:
        placeholder, conflict_clause, assignment = DIALECTS[self.dialect]
        return (
            f"INSERT INTO {self.name} ({', '.join(columns)}) "
            f"VALUES ({', '.join([placeholder] * len(columns))}) "
            f"{conflict_clause.format(keys=', '.join(self.keys))} "
            f"{', '.join(map(assignment.format, self.refresh))}"
        )

    @contextmanager
    def sender(self) -> Iterator[Send]:
        with closing(self.connect()) as connection:
            yield partial(self._send, connection)

    def _send(self, connection, records: list[dict]) -> str | None:
        values = [tuple(record.values()) for record in records]
        try:
            with closing(connection.cursor()) as cursor:
                cursor.executemany(self.statement([*records[0]]), values)
            connection.commit()
        except Exception as error:
            if not REJECTION_ERRORS & {cls.__name__ for cls in type(error).__mro__}:
                raise
            connection.rollback()
            return str(error)
        return None


@dataclass(frozen=True)
class BulkEndpoint:
    """A service that upserts single records at ``<url>/`` and batches at ``<url>/bulk``.

    ``headers`` is called on the executors, so credentials are never serialized with a task.
    """

    url: str
    headers: Callable[[], dict[str, str]] = dict
    timeout_seconds: int = 30
    open_request: Callable = urlopen

    @contextmanager
    def sender(self) -> Iterator[Send]:
        yield partial(self._send, self.headers() | {"Content-Type": "application/json"})

    def _send(self, headers: dict[str, str], records: list[dict]) -> str | None:
        if len(records) == 1:
            path = ""
            body = records[0]
            rejection_codes = RECORD_REJECTION_CODES
        else:
            path = "bulk"
            body = {"positions": records}
            rejection_codes = BATCH_REJECTION_CODES
        request = Request(
            f"{self.url.rstrip('/')}/{path}", json.dumps(body).encode(), headers
        )
        try:
            self.open_request(request, timeout=self.timeout_seconds).close()
        except HTTPError as error:
            if error.code not in rejection_codes:
                raise
            return (
                f"{error.code} {error.read(MAX_ERROR_LENGTH).decode(errors='replace')}"
            )
        return None


def deliver(
    df: DataFrame,
    keys: Sequence[str],
    destination: DatabaseTable | BulkEndpoint,
    max_connections: int = 8,
    batch_size: int = 500,
) -> DataFrame:
    """Return each row's delivery result; evaluating the returned DataFrame sends the rows.

    ``df`` must be unique on ``keys``. ``outcome`` is 'in_batch', 'alone' (sent individually after
    its batch was rejected) or 'refused', the last with the destination's ``error``.
    ``max_connections`` limits concurrent connections to the destination.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with destination.sender() as send:
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    yield _send_batch(send, batch.slice(start, batch_size), keys)

    timestamp_casts = {
        name: df[name].cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    result_schema = (
        df.select(*keys).schema.add("outcome", "string").add("error", "string")
    )
    return (
        df.withColumns(timestamp_casts)
        .repartition(max_connections, *keys)
        .mapInArrow(send_partition, result_schema)
    )


def _send_batch(
    send: Send, batch: pa.RecordBatch, keys: Sequence[str]
) -> pa.RecordBatch:
    records = batch.to_pylist()
    if send(records) is None:
        errors, outcomes = [None] * len(records), ["in_batch"] * len(records)
    else:
        errors = [send([record]) for record in records]
        outcomes = ["alone" if error is None else "refused" for error in errors]
    truncated_errors = [error and error[:MAX_ERROR_LENGTH] for error in errors]
    results = batch.select(keys).append_column(
        "outcome", pa.array(outcomes, pa.string())
    )
    return results.append_column("error", pa.array(truncated_errors, pa.string()))
