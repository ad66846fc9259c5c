"""Per-group row selection. Potentially skewed groups are reduced map-side before the shuffle."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from jobsieve.functions.text import ColumnOrName, as_column
from jobsieve.session import shuffle_partitions
from jobsieve.settings import MAX_GROUP_ROWS
from jobsieve.workspace import materialize, materialize_with_count, observe_metrics

# Hash partitioning only balances the load if each task gets several groups.
MIN_GROUPS_PER_TASK = 4


def _pick_per_group(agg_func, df, keys, order, aggregates) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    selected_row = agg_func(struct(*value_cols), struct(*order)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_row.*", *aggregates)
    )


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return each group's first row by ``order`` (nulls first), with group-level ``aggregates``."""
    return _pick_per_group(min_by, df, keys, order, aggregates)


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return each group's last row by ``order`` (nulls first), with group-level ``aggregates``."""
    return _pick_per_group(max_by, df, keys, order, aggregates)


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    count: int,
    salt_by: str | None = None,
    salts: int = 256,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``rank`` column.

    Spark keeps only ``count`` rows per group and task before the shuffle. If that is still too
    many across all tasks, pass an evenly distributed column as ``salt_by``: each group is then
    reduced within ``salts`` salt buckets first.
    """
    if salt_by:
        salt = pmod(xxhash64(salt_by), lit(salts))
        df = top_per_group(df, [*keys, salt], order, count).drop("rank")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def collect_ordered_list(value: ColumnOrName, order: Sequence[ColumnOrName]) -> Column:
    """Collect a group's values into a list sorted by ``order``. Use when the output needs a list."""
    entry = struct(struct(*order).alias("order"), as_column(value).alias("value"))
    return sort_array(collect_list(entry))["value"]


class GroupsBySize(NamedTuple):
    """Rows split into groups that fit in one task (``light``) and skewed groups (``heavy``).

    ``heavy_rows`` is the row count of ``heavy``.
    """

    light: DataFrame
    heavy: DataFrame
    heavy_rows: int


def split_by_size(
    df: DataFrame, keys: Sequence[str], max_group_size: int | None = None
) -> GroupsBySize:
    """Materialize ``df`` and split out the groups larger than `MAX_GROUP_ROWS`.

    Both steps are skipped if the caller passes a known ``max_group_size`` within that threshold.
    """
    threshold = MAX_GROUP_ROWS.number()
    if max_group_size is None or max_group_size > threshold:
        df, max_group_size = materialize_with_count(df)
    if max_group_size <= threshold:
        return GroupsBySize(df, df.limit(0), 0)
    return _split_by_threshold(df, keys, threshold)


def split_stored_by_size(df: DataFrame, keys: Sequence[str]) -> GroupsBySize:
    """Split out the groups that exceed `MAX_GROUP_ROWS` or are too large to partition evenly.

    Unlike `split_by_size`, this rescans the table's keys to count them instead of materializing.
    """
    balanced_size = ceil(
        df.count() / (MIN_GROUPS_PER_TASK * shuffle_partitions(df.sparkSession))
    )
    return _split_by_threshold(df, keys, min(balanced_size, MAX_GROUP_ROWS.number()))


def _split_by_threshold(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> GroupsBySize:
    # Groups are identified by key hash; a collision only causes a small group to be treated as skewed.
    hashed = df.withColumn("_group", xxhash64(lit(0), *keys))
    sizes = hashed.groupBy("_group").count().filter(col("count") > threshold)
    sizes, metrics = observe_metrics(sizes, heavy_rows=F.sum("count"))
    skewed_groups = materialize(sizes).select("_group")
    if not metrics.get["heavy_rows"]:
        return GroupsBySize(df, df.limit(0), 0)
    return GroupsBySize(
        hashed.join(skewed_groups, "_group", "left_anti").drop("_group"),
        hashed.join(skewed_groups, "_group", "left_semi").drop("_group"),
        metrics.get["heavy_rows"],
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so later per-group steps need no shuffle. Groups must fit in a task.

    Rows of a group compress well together. An explicit partition count stops Spark from coalescing
    partitions by compressed size, which would give each task more rows to sort.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
