"""A Bloom filter stored as a table, so both building and probing are distributed.

The filter is register-blocked (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): a value sets all its bits in one 64-bit word, so a probe is a single join on the word
index. With 24 bits per value, the false positive rate is about 0.1%.

To probe it outside Spark, concatenate the shards' words in order. Let h be XXH64 of the UTF-8 text
with seed 42, and g be XXH64 of the four-byte little-endian integer 1 with seed h. The word index
is h (signed) modulo the number of words, and the seven lowest six-bit groups of g give the bit
positions. For a member, all of those bits are set.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    xxhash64,
)

from jobsieve.operators.groups import collect_ordered_list
from jobsieve.operators.joins import lookup_join
from jobsieve.workspace import materialize_with_count

BITS_PER_VALUE = 24
NUM_HASHES = 7
MIN_WORDS = 64
WORDS_PER_SHARD = 4096


def _word_index(value_col: str, num_words: int) -> Column:
    return pmod(xxhash64(value_col), lit(num_words)).alias("word_no")


def _bit_mask(value_col: str) -> Column:
    """Build a value's bit mask from consecutive six-bit groups of a second hash."""
    second_hash = xxhash64(value_col, lit(1))
    positions = [
        shiftrightunsigned(second_hash, 6 * n).bitwiseAND(63) for n in range(NUM_HASHES)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), p.cast("int"))
        for p in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a Bloom filter over ``value_col``, as one row of ordered ``words`` per ``shard``."""
    members, num_members = materialize_with_count(
        df.select(value_col).filter(isnotnull(value_col)).distinct()
    )
    num_words = MIN_WORDS + num_members * BITS_PER_VALUE // 64
    masks = members.select(
        _word_index(value_col, num_words), _bit_mask(value_col).alias("word")
    )
    zero_words = (
        df.sparkSession.range(num_words).toDF("word_no").withColumn("word", lit(0))
    )
    words = (
        masks.unionByName(zero_words)
        .groupBy("word_no")
        .agg(bit_or("word").alias("word"))
    )
    shard = expr(f"word_no div {WORDS_PER_SHARD}").alias("shard")
    return words.groupBy(shard).agg(
        collect_ordered_list("word", ["word_no"]).alias("words")
    )


def probe_bloom_filter(
    df: DataFrame, value_col: str, shards: DataFrame, output_col: str
) -> DataFrame:
    """Add membership flag ``output_col``, with rare false positives and no false negatives."""
    num_words = shards.agg(F.sum(size("words"))).first()[0]
    words = shards.select("shard", posexplode("words").alias("place", "word")).select(
        (col("shard") * WORDS_PER_SHARD + col("place")).alias("word_no"), "word"
    )
    joined = lookup_join(
        df.select("*", _word_index(value_col, num_words)), words, ["word_no"]
    )
    mask = _bit_mask(value_col)
    return joined.select(
        *df.columns, (col("word").bitwiseAND(mask) == mask).alias(output_col)
    )
