"""Split texts into fragments so that identical byte windows are assigned to the same shard.

A window contains ``spread`` substrings of length ``window - spread + 1``. Its anchor is the one
with the smallest hash, leftmost on ties (a minimizer; Roberts et al., 2004). Identical windows have
the same anchor at the same offset. A fragment is a run of windows sharing an anchor, so each window
belongs to exactly one fragment, and only fragments with equal anchors need to be compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)

from jobsieve.llm.arrays import GOLDEN_RATIO_64, get_byte_buffers, runs
from jobsieve.llm.tasks import Batches, map_batches, numbers
from jobsieve.llm.text import hash_spans

# ``digest`` is the hash of the fragment, which begins at byte offset ``start`` in the document and
# contains ``windows`` windows. ``lead`` is the anchor's byte offset in the fragment. In periodic
# text, one row represents ``copies`` consecutive identical fragments, the last ending at ``stop``.
FRAGMENTS_SCHEMA = (
    "anchor bigint, digest bigint, doc_id bigint, start int, stop int, "
    "lead int, windows int, copies bigint"
)
_POSITION_BITS = 17
WINDOWS_PER_BATCH = 1 << (_POSITION_BITS - 1)
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)


def extract_fragments(docs: DataFrame, window: int, spread: int) -> DataFrame:
    """Split documents with non-null ``doc_id`` and ``text`` into `FRAGMENTS_SCHEMA` rows."""
    return map_batches(
        docs, partial(_fragment_batches, window=window, spread=spread), FRAGMENTS_SCHEMA
    )


class _Minimizers:
    """Finds each window's anchor with a rolling polynomial hash modulo 2 ** 64."""

    def __init__(self, window: int, spread: int):
        self.spread = spread
        self.anchor_bytes = window - spread + 1
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self.powers, self.inverse_powers = (
            np.cumprod(np.full(WINDOWS_PER_BATCH + window, base))
            for base in (GOLDEN_RATIO_64, inverse)
        )
        self.places = np.arange(WINDOWS_PER_BATCH + window, dtype=np.uint64)

    def of(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor position and the candidate anchor hash at every position."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
        hashes *= self.inverse_powers[: len(hashes)]
        minima = hashes & ~_POSITION_MASK | self.places[: len(hashes)]
        span = 1
        while span < self.spread:
            step = min(span, self.spread - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return (minima & _POSITION_MASK).view(np.int64), hashes.view(np.int64)


def _fragment_batches(batches: Batches, window: int, spread: int) -> Iterator[tuple]:
    minimizers = _Minimizers(window, spread)
    for batch in batches:
        data, offsets = get_byte_buffers(batch["text"])
        fragments = []
        for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
            chunk = data[chunk_start : chunk_start + WINDOWS_PER_BATCH + window - 1]
            fragments.append(
                _extract_chunk_fragments(
                    chunk, offsets - chunk_start, window, minimizers
                )
            )
        if fragments:
            anchors, digests, rows, *other_columns = map(
                np.concatenate, zip(*fragments)
            )
            yield anchors, digests, numbers(batch, "doc_id")[0][rows], *other_columns


def _extract_chunk_fragments(
    data, offsets, window: int, minimizers: _Minimizers
) -> tuple:
    """Extract fragments from a chunk of concatenated texts, excluding windows that span texts."""
    anchor_starts, hashes = minimizers.of(data)
    starts, window_counts = runs(anchor_starts)
    anchor_starts = anchor_starts[starts]
    rows = np.searchsorted(offsets, anchor_starts, "right") - 1
    stops = np.minimum(starts + window_counts + window - 1, offsets[rows + 1])
    starts = np.maximum(starts, offsets[rows])
    anchor_starts, rows, starts, stops = (
        values[stops - starts >= window]
        for values in (anchor_starts, rows, starts, stops)
    )
    digests = hash_spans(data, starts, stops).view(np.int64)
    run_starts, run_lengths = runs(rows, digests)
    last_stops = stops[run_starts + run_lengths - 1]
    anchor_starts, rows, starts, stops = (
        values[run_starts] for values in (anchor_starts, rows, starts, stops)
    )
    positions = (
        starts - offsets[rows],
        last_stops - offsets[rows],
        anchor_starts - starts,
    )
    return (
        hashes[anchor_starts],
        digests[run_starts],
        rows,
        *positions,
        stops - starts - window + 1,
        run_lengths,
    )


def refine_fragments(fragments: DataFrame, window: int, spread: int) -> DataFrame:
    """Split fragments using a smaller ``spread``. The input must have a ``bytes`` column.

    Windows are bucketed by anchor offset, with ``spread`` offsets per bucket. The bytes shared by
    all windows in a bucket become its new, longer anchor, which fewer fragments share. With a
    spread of 1, the anchor is the whole window.
    """
    lead = col("lead")
    num_windows = col("windows")
    buckets = sequence(floor((lead - num_windows + 1) / spread), floor(lead / spread))
    anchor_starts = transform(
        buckets, lambda bucket: (lead - bucket * spread).cast("int")
    )
    first_window = greatest(col("at") - spread + 1, lit(0))
    bucket_size = least("at", num_windows - 1) - first_window + 1
    fragment_bytes = substring("bytes", first_window + 1, bucket_size + window - 1)
    anchor_bytes = substring("bytes", col("at") + 1, window - spread + 1)
    return fragments.withColumn("at", explode(anchor_starts)).select(
        xxhash64("anchor", lead - col("at"), anchor_bytes).alias("anchor"),
        xxhash64(fragment_bytes).alias("digest"),
        "doc_id",
        (col("start") + first_window).alias("start"),
        (col("start") + first_window + bucket_size + window - 1).alias("stop"),
        (col("at") - first_window).alias("lead"),
        bucket_size.alias("windows"),
        "copies",
        fragment_bytes.alias("bytes"),
    )
