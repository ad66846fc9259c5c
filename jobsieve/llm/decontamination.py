"""Detect benchmark contamination in documents using approximate passage matching.

A passage of ``m`` characters and a match with ``e`` edits share at least ``m + 1 - q * (e + 1)``
q-grams (the q-gram lemma), on at most ``e + 1`` adjacent diagonals. The q-grams shared with whole
items are therefore counted in overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006). Where
both the q-gram and short-gram counts meet their thresholds, a shared q-gram is extended in both
directions, one edit at a time (Landau and Vishkin, 1989). The filters produce no false negatives,
regardless of where a match starts in the item.

The benchmark is indexed in blocks of bounded size. Each block is broadcast, so the documents are
scanned once per block and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from jobsieve.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_starts,
    slice_by_weight,
)
from jobsieve.llm.tables import (
    read_corpus_table,
    read_documents,
    store,
    texts,
    sanitise_text,
)
from jobsieve.llm.tasks import Batches, limit_batch_bytes, broadcast, map_batches
from jobsieve.llm.text import folded, hash_ngrams
from jobsieve.operators.joins import lookup_join

BYTES_AT_ONCE = 1 << 20
POSITIONS_PER_BATCH = 1 << 16
HITS_AT_ONCE = 1 << 20
SEEDS_PER_BATCH = 1 << 11
SHORT_Q = 4
# Match on letters, marks and digits. Ignore case, punctuation and whitespace.
UNICODE_CATEGORIES = "LMN"
_MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, passage_start int, passage_chars int, edits int"
)


@dataclass(frozen=True)
class MatchRule:
    """Match criteria: a passage matches if it has at most ``error_rate`` edits per character.

    A passage is any substring of an item with at least ``passage_chars`` characters. Shorter items
    are matched whole, and items under ``min_chars`` characters are skipped to avoid chance matches.
    """

    passage_chars: int = 50
    error_rate: float = 0.1
    min_chars: int = 32
    q: int = 8

    def __post_init__(self):
        min_length = min(self.min_chars, self.passage_chars)
        if (
            self.shared_grams(
                np.arange(min_length, 2 * self.passage_chars), self.q
            ).min()
            < 1
        ):
            raise ValueError(
                "with q this large, a copy might share no q-gram with its passage"
            )

    @property
    def max_edits(self) -> int:
        """The search's edit limit. A match with more edits is so long that one half also matches."""
        return int(self.edit_budget(2 * self.passage_chars - 1))

    def edit_budget(self, length):
        return np.floor(self.error_rate * length + 1e-9).astype(np.int64)

    def shared_grams(self, length, q: int):
        return length + 1 - q * (self.edit_budget(length) + 1)

    def fewest_grams(self, item_lengths: np.ndarray, q: int) -> np.ndarray:
        """Return the minimum number of q-grams shared with any match, for each item length."""
        passage_threshold = self.shared_grams(
            np.arange(self.passage_chars, 2 * self.passage_chars), q
        ).min()
        return np.where(
            item_lengths < self.passage_chars,
            self.shared_grams(item_lengths, q),
            passage_threshold,
        )


def find_passages(
    docs_df: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Return one row per document and matched span of a benchmark item (``item_id``, ``text``).

    Overlapping or adjacent matches, each with up to `MatchRule.max_edits` edits, are merged into
    one span. The output has ``doc_id``, ``item_id``, the span's offset and length in the normalised
    item (``passage_start``, ``passage_chars``), and the minimum ``edits`` of any match in the span.
    Each index covers about ``block_chars`` characters of the benchmark.

    Null and empty texts in either table never match, and long texts are searched in full. Duplicate
    rows and tied matches are deduplicated. Items without an ID are reported with a null
    ``item_id``. Rows without a ``doc_id`` are dropped and extra columns are ignored. The result is
    empty if either table is empty.
    """
    spark = docs_df.sparkSession
    match_dfs = []
    for items in _iter_benchmark_blocks(benchmark, block_chars):
        index = broadcast(spark, PassageIndex(items, rule))
        match_dfs.append(
            store(
                map_batches(
                    texts(docs_df),
                    partial(_search_batches, index=index),
                    _MATCHES_SCHEMA,
                )
            )
        )
        index.unpersist()
    matches_df = reduce(DataFrame.union, match_dfs)
    return matches_df.groupBy(matches_df.columns[:-1]).agg(
        F.min("edits").alias("edits")
    )


def _iter_benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list]:
    """Yield benchmark items in one or more blocks, holding one block in memory at a time."""
    block, num_chars = [], 0
    for item in benchmark.select(
        col("item_id").cast("bigint"), sanitise_text()
    ).toLocalIterator():
        if block and num_chars + len(item.text) > block_chars:
            yield block
            block, num_chars = [], 0
        block.append(item)
        num_chars += len(item.text) + 1
    yield block


def _search_batches(batches: Batches, index) -> Iterator[tuple]:
    index = index.value
    for batch in limit_batch_bytes(batches, BYTES_AT_ONCE):
        rows, item_indices, *span_columns = index.search(batch["text"])
        yield batch["doc_id"].take(rows), index.item_ids.take(
            item_indices
        ), *span_columns


class _NormalisedTexts:
    """Normalised texts delimited by ``fence``, a sentinel that never matches the other input."""

    def __init__(self, batch: pa.Array, fence: int):
        self.symbols, self.offsets = folded(batch, UNICODE_CATEGORIES)
        self.symbols[self.offsets[:-1]] = self.symbols[self.offsets[1:] - 1] = fence

    def locate(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's text index, offset in that text and remaining length."""
        rows = np.searchsorted(self.offsets, places, "right") - 1
        return (
            rows,
            places - self.offsets[rows] - 1,
            self.offsets[rows + 1] - 1 - places,
        )

    def short_grams(self, size: int, padding: int) -> np.ndarray:
        """Return a 16-bit hash of the n-gram at each position, with ``padding`` on both sides."""
        symbols = np.pad(self.symbols.astype(np.uint16), (padding, padding + size))
        hashes = np.zeros(len(symbols) - size + 1, np.uint16)
        for step in range(size):
            hashes *= np.uint16(0x9E37)
            hashes += symbols[step : step + len(hashes)]
        return hashes


class PassageIndex:
    """A block of benchmark items with an inverted index from q-gram hashes to their positions.

    A seed is the start of a run of shared q-grams. Throughout this class, ``own`` holds positions
    in the benchmark items and ``places`` holds the corresponding positions in the documents.
    """

    def __init__(self, items: list, rule: MatchRule):
        self.rule = rule
        self.short_q = min(SHORT_Q, rule.q)
        self.items = _NormalisedTexts(
            pa.array([i.text for i in items], pa.string()), fence=1
        )
        self.item_ids = pa.array([i.item_id for i in items], pa.int64())
        item_lengths = np.diff(self.items.offsets) - 2
        self.bounds, self.short_bounds = (
            rule.fewest_grams(item_lengths, q).astype(np.int32)[
                get_parent_indices(item_lengths + 2)
            ]
            for q in (rule.q, self.short_q)
        )
        # A match extending this far from its seed has already met the short-gram threshold.
        self.reach = (
            int(self.short_bounds.max(initial=0)) + self.short_q * rule.max_edits
        )
        self.margin = self.reach + rule.max_edits
        self.short_grams = self.items.short_grams(self.short_q, self.margin)

        gram_counts = np.where(
            item_lengths < rule.min_chars, 0, item_lengths - rule.q + 1
        )
        own = concat_ranges(self.items.offsets[:-1] + 1, gram_counts)
        self.slot_bits = int(np.clip(len(own).bit_length() + 3, 10, 23))
        slots = self._slots(self.items.symbols)[own]
        self.slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        )
        self.slot_offsets = self.slot_offsets.astype(np.int32)
        self.occupied = np.diff(self.slot_offsets) > 0
        self.entries = own[np.argsort(slots)]

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        return (
            hash_ngrams(symbols, self.rule.q) >> np.uint64(64 - self.slot_bits)
        ).view(np.int64)

    def search(self, batch: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the batch row, item index, start, length and minimum edits of each matched span."""
        docs = _NormalisedTexts(batch, fence=0)
        spans = np.zeros((4, 0), np.int64)
        short_grams = docs.short_grams(self.short_q, self.margin)
        for hits in self._hits(docs.symbols):
            seeds = self._promising_seeds(docs.symbols, *hits)
            seeds = seeds[:, self._share_short_grams(short_grams, *seeds)]
            for start in range(0, seeds.shape[1], SEEDS_PER_BATCH):
                matches = self._extend(docs, *seeds[:, start : start + SEEDS_PER_BATCH])
                spans = _merge_overlapping_matches(np.hstack([spans, matches]))
        rows, starts, stops, edits = spans
        item_indices, item_offsets, _ = self.items.locate(starts)
        return rows, item_indices, item_offsets, stops - starts, edits

    def _hits(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item and document positions of q-grams that hash to the same slot."""
        places, slots = [], []
        for start in range(0, len(symbols), POSITIONS_PER_BATCH):
            probe_slots = self._slots(
                symbols[start : start + POSITIONS_PER_BATCH + self.rule.q - 1]
            )
            hit_indices = np.flatnonzero(self.occupied.take(probe_slots))
            places.append(hit_indices + start)
            slots.append(probe_slots[hit_indices])
        places = np.concatenate(places)
        slots = np.concatenate(slots)
        slot_starts = self.slot_offsets[slots]
        slot_sizes = self.slot_offsets[slots + 1] - slot_starts

        for chunk in slice_by_weight(slot_sizes, HITS_AT_ONCE):
            # Overlap chunks so that a seed and its supporting hits fall in the same chunk.
            chunk = slice(
                chunk.start,
                chunk.stop + 2 * self.rule.passage_chars + self.rule.max_edits,
            )
            own = self.entries[concat_ranges(slot_starts[chunk], slot_sizes[chunk])]
            yield own, np.repeat(places[chunk], slot_sizes[chunk])

    def _promising_seeds(self, symbols, own, places) -> np.ndarray:
        """Return seeds followed by enough nearby hits in one band to satisfy the q-gram lemma."""
        window_size = 2 * self.rule.passage_chars
        max_shift = self.rule.max_edits
        band_bits = max_shift.bit_length() + 3
        position_bits = (len(self.bounds) + window_size).bit_length()
        # Each sort key packs a hit's band, item position and diagonal offset within the band.
        position_shift = band_bits + 1
        band_shift = band_bits + 1 + position_bits
        diagonals = places - own
        band_offsets = diagonals & ((1 << band_bits) - 1)
        keys = (
            diagonals >> band_bits << band_shift | own << position_shift | band_offsets
        )
        # Extend each band over the first diagonals of the next, so every match fits in one band.
        keys = np.append(
            keys,
            keys[band_offsets < max_shift] + ((1 << band_bits) - (1 << band_shift)),
        )
        keys.sort()

        position_keys = keys >> position_shift
        own = position_keys & ((1 << position_bits) - 1)
        last_hits = np.arange(-1, len(keys) - 1) + self.bounds.take(own)
        is_dense = (last_hits < len(keys)) & (
            position_keys.take(last_hits, mode="clip") - position_keys <= window_size
        )
        keys = keys.compress(is_dense)
        own = own.compress(is_dense)
        places = (
            own
            + (keys >> band_shift << band_bits)
            + (keys & ((1 << position_shift) - 1))
        )
        is_run_start = self.items.symbols[own - 1] != symbols[places - 1]
        is_run_start &= self.items.symbols[own] == symbols[places]
        return np.stack([own[is_run_start], places[is_run_start]])

    def _share_short_grams(self, short_grams, own, places) -> np.ndarray:
        """Check the short-gram threshold around each seed, to reject isolated shared words."""
        max_shift = self.rule.max_edits
        width = 2 * self.margin + 1
        item_windows, doc_windows = (
            sliding_window_view(g, width) for g in (self.short_grams, short_grams)
        )
        counts = np.zeros(len(own), np.int32)
        for start in range(0, len(own), SEEDS_PER_BATCH):
            chunk = slice(start, start + SEEDS_PER_BATCH)
            item_grams = item_windows[own[chunk]].ravel()
            doc_grams = doc_windows[places[chunk]].ravel()
            is_shared = np.zeros(len(doc_grams), bool)
            size = len(doc_grams) - 2 * max_shift
            for shift in range(2 * max_shift + 1):
                is_shared[:size] |= (
                    item_grams[max_shift : max_shift + size]
                    == doc_grams[shift : shift + size]
                )
            counts[chunk] = is_shared.reshape(-1, width)[:, : 2 * self.reach + 1].sum(
                1, np.int32
            )
        return counts >= self.short_bounds[own]

    def _extend(
        self, docs: _NormalisedTexts, own: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Extend seeds and return the row, start, stop and minimum edits of each that matches."""
        _, item_offsets, item_remaining = self.items.locate(own)
        rows, doc_offsets, doc_remaining = docs.locate(places)
        extend = partial(
            _extend_seeds, self.items.symbols, docs.symbols, self.rule.max_edits
        )
        left = extend(-1, own - 1, places - 1, item_offsets, doc_offsets)
        right = extend(1, own, places, item_remaining, doc_remaining)

        edits, left_edits = np.tril_indices(self.rule.max_edits + 1)
        left = left[left_edits]
        right = right[edits - left_edits]
        edits = edits[:, None]
        is_match = left + right >= np.minimum(
            item_offsets + item_remaining, self.rule.passage_chars
        )
        is_match &= edits <= self.rule.edit_budget(left + right)
        starts = own - (left * is_match).max(axis=0)
        stops = own + (right * is_match).max(axis=0)
        min_edits = np.where(is_match, edits, self.rule.max_edits).min(axis=0)
        return np.stack([rows, starts, stops, min_edits])[:, is_match.any(axis=0)]


def _extend_seeds(
    wanted, text, max_edits: int, step: int, own, places, own_room, room
) -> np.ndarray:
    """Return the aligned length of ``wanted`` in direction ``step``, per edit count and seed."""
    diagonals = np.arange(-max_edits - 1, max_edits + 2)[:, None]
    limits = np.minimum(own_room, room - diagonals)
    unreachable = -max_edits - 2
    wavefront = np.where(diagonals == 0, np.zeros_like(limits), unreachable)
    aligned_lengths = []
    for _ in range(max_edits + 1):
        wavefront = np.minimum(wavefront, limits)
        wavefront[wavefront < np.maximum(0, -diagonals)] = unreachable
        (diag_idx, seed_idx), width = np.nonzero(wavefront >= 0), 2
        while len(seed_idx):
            offsets = wavefront[diag_idx, seed_idx] + np.arange(width)[:, None]
            doc_symbols = text.take(
                places[seed_idx] + step * (offsets + diagonals[diag_idx, 0]),
                mode="clip",
            )
            is_equal = (
                wanted.take(own[seed_idx] + step * offsets, mode="clip") == doc_symbols
            )
            all_equal = is_equal.all(axis=0)
            wavefront[diag_idx, seed_idx] += np.where(
                all_equal, width, is_equal.argmin(axis=0)
            )
            diag_idx = diag_idx[all_equal]
            seed_idx = seed_idx[all_equal]
            width = min(4 * width, 128)
        aligned_lengths.append(wavefront.max(axis=0))
        wavefront[1:-1] = np.maximum(
            np.maximum(wavefront[1:-1], wavefront[2:]) + 1, wavefront[:-2]
        )
    return np.array(aligned_lengths)


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge each row's matches (row, start, stop, edits) with overlapping or adjacent item spans."""
    rows, starts, stops, edits = matches[:, np.lexsort(matches[1::-1])]
    is_group_start = np.ones(len(rows), bool)
    is_group_start[1:] = (rows << 32 | starts)[1:] > np.maximum.accumulate(
        rows << 32 | stops
    )[:-1]
    group_starts = np.flatnonzero(is_group_start)
    stops = np.maximum.reduceat(stops, group_starts)
    edits = np.minimum.reduceat(edits, group_starts)
    return np.stack([rows[group_starts], starts[group_starts], stops, edits])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched items, passage count and minimum edits."""
    docs_df = read_documents(spark, data_dir)
    passages_df = find_passages(
        docs_df, read_corpus_table(spark, data_dir, "benchmark")
    )
    summary_df = passages_df.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        count("*").alias("n_passages"),
        F.min("edits").alias("fewest_edits"),
    )
    return lookup_join(texts(docs_df).select("doc_id"), summary_df, ["doc_id"]).select(
        "doc_id",
        col("n_passages").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("n_passages", lit(0)).alias("n_passages"),
        "fewest_edits",
    )
