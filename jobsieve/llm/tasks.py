"""Helpers for running NumPy code on size-bounded batches of a partition in Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobsieve.llm.arrays import find_run_starts, slice_by_weight
from jobsieve.session import shuffle_partitions

Batches = Iterable[pa.RecordBatch]

# The shuffle partition count is sized for the cluster, so cap tasks at a small multiple of it.
MAX_TASKS_PER_PARTITION = 4


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` with `mapInArrow`. It must yield the schema's columns as arrays or lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Repartition by a numeric ``key`` and call ``func`` on batches of complete, contiguous groups.

    Unlike `applyInArrow`, one call handles many small groups. The caller must bound the group size,
    and should set ``n_tasks`` if the work is much more expensive than the shuffle size suggests.
    """

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch)

    max_tasks = MAX_TASKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    partitioned = (
        df.repartition(min(n_tasks, max_tasks), key) if n_tasks else df.repartition(key)
    )
    return map_batches(partitioned.sortWithinPartitions(key), process_partition, schema)


def _align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Extend each sorted batch to the end of its last group, so no group spans two batches."""
    pending = []
    for batch in batches:
        if pending:
            group_end = np.count_nonzero(
                batch[key].to_numpy() == pending[-1][key][-1].as_py()
            )
            if group_end < batch.num_rows:
                yield pa.concat_batches([*pending, batch[:group_end]])
                pending, batch = [], batch[group_end:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    """Yield each run of consecutive rows with the same numeric ``key``."""
    starts = find_run_starts(batch[key].to_numpy())
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch[start:stop]


def limit_batch_bytes(
    batches: Batches, max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes``, or a single oversized value."""
    for batch in batches:
        for chunk in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def numbers(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Return the given columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even where its class cannot be imported."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        buffers = []
        payload = cloudpickle.dumps(
            self.value, protocol=5, buffer_callback=buffers.append
        )
        return partial(pickle.loads, buffers=buffers), (payload,)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to all workers. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
