"""Joins between fact tables and lookup tables that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with few rows per key, letting Spark split skewed keys.

    Spark broadcasts the lookup table if its measured size is small. Otherwise adaptive query
    execution splits skewed fact partitions, but only if both sides come directly from a shuffle; a
    table just grouped by the join keys would keep its partitioning and prevent that. Adding the
    keys' hash as an extra join key forces a shuffle on both sides.
    """
    key_hash = F.hash(*keys)
    sides = [side.withColumn("_spread", key_hash) for side in (facts, lookup)]
    return sides[0].join(sides[1], [*keys, "_spread"], how).drop("_spread")
