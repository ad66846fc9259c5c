"""Running aggregates and forward fills over groups of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from jobsieve.functions.text import ColumnOrName, as_column, or_default
from jobsieve.operators.groups import split_by_size
from jobsieve.session import shuffle_partitions
from jobsieve.settings import MAX_GROUP_ROWS
from jobsieve.workspace import materialize

BLOCKS_PER_SHUFFLE_PARTITION = 4


@dataclass(frozen=True)
class RunningSum:
    """Running sum of ``value``; 0 for an empty window."""

    value: ColumnOrName

    def over(self, window: WindowSpec, initial: Column) -> Column:
        return or_default(initial, 0) + or_default(F.sum(self.value).over(window), 0)

    def aggregate(self, order: Sequence[str]) -> Column:
        return F.sum(self.value)


@dataclass(frozen=True)
class RunningLast:
    """Last non-null ``value`` (forward fill); null if there is none."""

    value: ColumnOrName

    def over(self, window: WindowSpec, initial: Column) -> Column:
        return coalesce(last(self.value, ignorenulls=True).over(window), initial)

    def aggregate(self, order: Sequence[str]) -> Column:
        return max_by(
            self.value, when(as_column(self.value).isNotNull(), struct(*order))
        )


@dataclass(frozen=True)
class RunningMin:
    """Running minimum of ``value``; null if there is none."""

    value: ColumnOrName

    def over(self, window: WindowSpec, initial: Column) -> Column:
        return least(F.min(self.value).over(window), initial)

    def aggregate(self, order: Sequence[str]) -> Column:
        return F.min(self.value)


@dataclass(frozen=True)
class RunningMax:
    """Running maximum of ``value``; null if there is none."""

    value: ColumnOrName

    def over(self, window: WindowSpec, initial: Column) -> Column:
        return greatest(F.max(self.value).over(window), initial)

    def aggregate(self, order: Sequence[str]) -> Column:
        return F.max(self.value)


# Each type has a window form seeded with an initial value (`over`) and a groupBy form (`aggregate`).
RunningAggregate = RunningSum | RunningLast | RunningMin | RunningMax


def running_count_if(condition: Column | bool = True) -> RunningSum:
    """Return a running count of the rows that satisfy ``condition``."""
    return RunningSum(lit(condition).cast("bigint"))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_group_size: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the group's rows strictly before the current one.

    ``order`` must be unique within a group. Small groups use a single window. Skewed groups are
    range-partitioned into blocks of similar size, since a window would send each to one task.
    """
    groups = split_by_size(rows, keys, max_group_size)
    window = _preceding_rows_window(keys, order)
    result = groups.light.withColumns(
        {name: agg.over(window, lit(None)) for name, agg in aggregates.items()}
    )
    if groups.heavy_rows:
        blocks = _split_into_blocks(groups.heavy, [*keys, *order], groups.heavy_rows)
        result = result.unionByName(
            _running_aggregates_by_block(blocks, keys, order, aggregates)
        )
    return result


def number_rows(rows: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 0-based row number by ``order``, avoiding a single-partition sort."""
    single_group = rows.withColumn("_all", lit(0))
    return with_running_aggregates(
        single_group, ["_all"], order, **{output_col: running_count_if()}
    ).drop("_all")


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_into_blocks(
    rows: DataFrame, order: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition rows and add a ``_block`` id, materialized so it is stable across reads."""
    required_partitions = ceil(row_count / MAX_GROUP_ROWS.number())
    num_blocks = BLOCKS_PER_SHUFFLE_PARTITION * min(
        required_partitions, shuffle_partitions(rows.sparkSession)
    )
    partitioned = rows.repartitionByRange(num_blocks, *order)
    return materialize(partitioned.withColumn("_block", spark_partition_id()))


def _running_aggregates_by_block(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per block, seeded from the group's preceding blocks."""
    block_key = struct(*keys, "_block").alias("_piece")
    partials = blocks.groupBy(*keys, "_block").agg(
        *(agg.aggregate(order).alias(name) for name, agg in aggregates.items())
    )
    block_window = _preceding_rows_window(keys, ["_block"])
    prefix_exprs = [
        type(agg)(name).over(block_window, lit(None)).alias(name)
        for name, agg in aggregates.items()
    ]
    # Only a block's first group can start in an earlier block, so this has at most one row per block.
    initial_values = (
        partials.select(
            block_key,
            struct(*prefix_exprs).alias("_carried"),
            count("*").over(block_window).alias("blocks_before"),
        )
        .filter("blocks_before > 0")
        .drop("blocks_before")
    )
    row_window = _preceding_rows_window([*keys, "_block"], order)
    return (
        blocks.select("*", block_key)
        .join(broadcast(initial_values), "_piece", "left")
        .withColumns(
            {
                name: agg.over(row_window, col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop("_piece", "_block", "_carried")
    )
