"""Bitmap-prefiltered joins that avoid shuffling documents with no match in a lookup table.

The lookup table's join keys are hashed into a broadcast bitmap of at most `BITMAP_WORDS` words.
Rows whose bit is unset cannot match and skip the join. False positives cost time but do not affect
the result. The lookup table is read twice, so it should be materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from jobsieve.operators.joins import lookup_join

BITMAP_WORDS = 1 << 18


def _bitmap_word_index(key: str) -> Column:
    return pmod(xxhash64(shiftright(key, 6)), lit(BITMAP_WORDS)).alias("_word_no")


def split_by_bitmap(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and candidate matches on an integer join ``key``."""
    bit = col(key).bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    bitmap = lookup_df.groupBy(_bitmap_word_index(key)).agg(bit_or(mask).alias("_word"))
    joined = rows.select("*", _bitmap_word_index(key)).join(
        broadcast(bitmap), "_word_no", "left"
    )
    is_set = bit_get("_word", bit).eqNullSafe(1)
    return joined.filter(~is_set).select(rows.columns), joined.filter(is_set).select(
        rows.columns
    )


def join_with_prefilter(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Prefilter ``rows`` with a bitmap, then inner-join or semi-join them to ``lookup_df``."""
    return lookup_join(split_by_bitmap(rows, lookup_df, key)[1], lookup_df, [key], how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or appears in ``excluded``, keeping all columns."""
    keyed_docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), struct("*").alias("row")
    )
    unmatched, candidates = split_by_bitmap(keyed_docs, excluded, "doc_id")
    false_positives = lookup_join(
        candidates, excluded.select("doc_id"), ["doc_id"], "left_anti"
    )
    return unmatched.unionByName(false_positives).select("row.*")
