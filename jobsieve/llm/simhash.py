"""Near-duplicate detection using SimHash and bit-sliced fingerprint comparison.

Fingerprints are deduplicated, and their 64 bits are split into ``radius + k`` bands. Fingerprints
within the Hamming radius match on at least ``k`` bands, so they share a bucket in one of the hash
tables keyed by ``k`` bands (Manku et al., WWW 2007). ``k`` grows with the corpus to keep buckets
small, and any remaining skewed buckets are split into tiles. Neither affects the result.

Within a task, each block of 64 fingerprints is stored as 64 bit planes. A fingerprint is compared
with a whole block by accumulating per-plane mismatches in carry-save counters, stopping early once
all counters exceed the radius. Tasks emit a spanning forest instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    xxhash64,
)

from jobsieve.llm.arrays import get_parent_indices, concat_ranges, runs, slice_by_weight
from jobsieve.llm.tables import read_documents, store, store_with_metrics, texts
from jobsieve.llm.tasks import (
    Batches,
    limit_batch_bytes,
    map_batches,
    map_groups,
    numbers,
)
from jobsieve.llm.text import hash_spans, split_words
from jobsieve.llm.union_find import POINTERS_SCHEMA, find_roots, union_edges, with_root
from jobsieve.operators.joins import lookup_join

BYTES_AT_ONCE = 1 << 20
BLOCKS_PER_BATCH = 1 << 14
PLANES_BETWEEN_CHECKS = 8
# Target bucket size: keys are lengthened until uniformly distributed fingerprints stay within it.
USUAL_BUCKET = 256
_ALL_LANES = ~np.uint64(0)


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 2048
) -> DataFrame:
    """Find connected components of documents whose fingerprints differ in at most ``radius`` bits.

    Returns ``doc_id``, the 64-bit ``fingerprint``, ``component_id`` (the component's smallest id)
    and ``kept`` (true for that document). A task compares about ``2 * tile_size`` fingerprints at
    a time.

    Null, empty or blank text has fingerprint 0 and is matched like any other. Long texts are not
    truncated, and tied bits resolve to 0. Duplicate rows get the same result, rows with a null
    ``doc_id`` are dropped, extra columns are ignored, and empty input returns an empty result.
    """
    fingerprints = store(fingerprint_documents(docs, shingle_words))
    distinct_df, metrics = store_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        size=count("*"),
    )
    tiles = _assign_tiles(
        distinct_df, _build_table_masks(metrics["size"], radius), tile_size
    )
    roots = find_roots(
        map_groups(tiles, "tile", partial(_link_tiles, radius=radius), POINTERS_SCHEMA)
    )
    components = with_root(distinct_df, roots, "first_id", "component_id")
    is_canonical = col("doc_id") == col("component_id")
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", is_canonical.alias("kept")
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def compute_fingerprints(batches: Batches) -> Iterator[tuple]:
        for batch in limit_batch_bytes(batches, BYTES_AT_ONCE):
            words = split_words(batch["text"])
            word_counts = np.diff(words.offsets)
            widths = np.clip(word_counts, 1, shingle_words)
            shingle_counts = word_counts - widths + 1
            first_word_idx = concat_ranges(words.offsets[:-1], shingle_counts)
            stops = words.bounds[first_word_idx + np.repeat(widths, shingle_counts)] - 1
            hashes = hash_spans(words.data, words.bounds[first_word_idx], stops)
            yield batch["doc_id"], _majority_bits(hashes, shingle_counts)

    return map_batches(
        texts(docs), compute_fingerprints, "doc_id bigint, fingerprint bigint"
    )


def _majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each hash sequence's bitwise majority, counting set bits with per-byte histograms."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = get_parent_indices(lengths) * 256
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(bin_offsets + byte, minlength=256 * len(lengths))
        bit_counts.append(histograms.reshape(-1, 256) @ byte_to_bits)
    majority = 2 * np.hstack(bit_counts) > lengths[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _build_table_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return each hash table's key mask. Fingerprints within ``radius`` match on at least one."""
    bands_per_key = 1
    while n_fingerprints > USUAL_BUCKET * 2 ** (
        64 * bands_per_key / (radius + bands_per_key)
    ):
        bands_per_key += 1
    bits = np.int64(1) << np.arange(64)
    band_masks = [
        int(band.sum()) for band in np.array_split(bits, radius + bands_per_key)
    ]
    return [sum(key_bands) for key_bands in combinations(band_masks, bands_per_key)]


def _assign_tiles(
    distinct_df: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Assign fingerprints to buckets, salting oversized buckets into one tile per pair of salts."""
    keys = [
        xxhash64(lit(table_idx), col("fingerprint").bitwiseAND(mask))
        for table_idx, mask in enumerate(masks)
    ]
    entries = distinct_df.withColumn("bucket", explode(array(*keys)))
    salt_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("shares")
    )
    entries = lookup_join(
        entries, store(salt_counts.filter("shares > 1")), ["bucket"]
    ).fillna({"shares": 1})
    entries = entries.withColumn("other", explode(sequence(lit(0), col("shares") - 1)))
    salt = pmod(xxhash64("fingerprint"), "shares")
    tile = xxhash64("bucket", least(salt, "other"), greatest(salt, "other"))
    return entries.select(tile.alias("tile"), "fingerprint", "first_id")


def _link_tiles(batch: pa.RecordBatch, radius: int) -> Iterator[tuple]:
    """Compare each fingerprint blockwise with the later ones in its tile and union the matches."""
    tiles, fingerprints, ids = numbers(batch, "tile", "fingerprint", "first_id")
    planes = to_bit_planes(fingerprints)
    starts, sizes = runs(tiles)
    last_in_tile = np.repeat(starts + sizes - 1, sizes)
    query_idx = np.flatnonzero(np.arange(len(last_in_tile)) < last_in_tile)
    first_block = (query_idx + 1) // 64
    block_counts = last_in_tile[query_idx] // 64 - first_block + 1
    for chunk in slice_by_weight(block_counts, BLOCKS_PER_BATCH):
        row_idx = np.repeat(query_idx[chunk], block_counts[chunk])
        blocks = concat_ranges(first_block[chunk], block_counts[chunk])
        skip_low = np.maximum(row_idx + 1 - 64 * blocks, 0).astype(np.uint64)
        skip_high = np.maximum(64 * blocks + 63 - last_in_tile[row_idx], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matches, lane = find_lanes_within_radius(
            fingerprints[row_idx], planes, blocks, lanes, radius
        )
        yield union_edges(ids[row_idx[matches]], ids[64 * blocks[matches] + lane])


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, in blocks of 64.

    Bit ``lane`` of ``planes[i, block]`` is bit ``i`` of fingerprint ``64 * block + lane``.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_lanes_within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected ``lanes`` of its block and return (query, lane) matches.

    ``counters[d]`` holds binary digit ``d`` of 64 Hamming distances. The counters are biased so
    that exceeding ``radius`` overflows the top digit, which deactivates the lane.
    """
    n_digits = max(1, radius.bit_length())
    bias = 2**n_digits - 1 - radius
    counters = [lanes * np.uint64(bias >> digit & 1) for digit in range(n_digits)]
    query_idx = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_low, diff_high = (
            planes[b][blocks] ^ (queries << (63 - b) >> 63).view(np.uint64)
            for b in (bit, bit + 1)
        )
        partial_sum = diff_low ^ diff_high
        carry = (diff_low & diff_high) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            query_idx, queries, blocks, lanes, *counters = (
                values[active]
                for values in (query_idx, queries, blocks, lanes, *counters)
            )
    matches, lane = np.nonzero(_unpack_bits(lanes))
    return query_idx[matches], lane


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_simhash_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
