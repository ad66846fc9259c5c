"""Match many phrases against many texts using equi-joins instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    size,
    split,
    struct,
    xxhash64,
)

from jobsieve.functions.words import WORD_BOUNDARY
from jobsieve.operators.columns import with_computed_columns
from jobsieve.operators.joins import lookup_join


def _segments(marked_col: str) -> Column:
    """Split marked text into the segments between its first and last word boundary."""
    parts = split(marked_col, WORD_BOUNDARY)
    return F.slice(parts, 2, greatest(size(parts) - 2, lit(0)))


def find_phrases(df: DataFrame, marked_col: str, phrases: DataFrame) -> DataFrame:
    """Return one row per input row and ``needle`` found in ``marked_col``; see `functions.words`.

    Text is split into segments at word boundaries, and a phrase is a sequence of whole segments.
    Each segment is joined to the lengths of the phrases starting with it, so only n-grams of those
    lengths are compared. ``marked_col`` is dropped, and ``df`` must be unique on the other columns.
    """
    phrases = phrases.filter(col("needle") != "").distinct()
    segments = _segments("needle")
    phrase_lengths = phrases.select(
        get(segments, 0).alias("segment"), size(segments).alias("length")
    )

    # Key segments by text hash to avoid shuffling the full text with each one.
    # A hash collision only adds extra candidates to compare.
    texts = with_computed_columns(
        df, _hash=xxhash64(marked_col), _segments=_segments(marked_col)
    )
    starts = texts.withColumn("_size", size("_segments")).select(
        "_hash", "_size", posexplode("_segments").alias("start", "segment")
    )
    spans = (
        lookup_join(starts, phrase_lengths.distinct(), ["segment"], "inner")
        .filter("start + length <= _size")
        .groupBy("_hash")
        .agg(collect_set(struct("start", "length")).alias("_spans"))
    )

    ngram = F.slice("_segments", col("_span.start") + 1, col("_span.length"))
    phrase = concat(
        lit(WORD_BOUNDARY), array_join(ngram, WORD_BOUNDARY), lit(WORD_BOUNDARY)
    )
    candidates = (
        lookup_join(texts, spans, ["_hash"], "inner")
        .withColumn("_span", explode("_spans"))
        .select(*df.drop(marked_col).columns, phrase.alias("needle"))
    )
    return lookup_join(candidates, phrases, ["needle"], "left_semi").distinct()
