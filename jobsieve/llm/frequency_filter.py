"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

A count is quantised to a level (its bit length) and stored in unary by inserting the events
``(key, 1)`` through ``(key, level)``. A lookup probes successive levels until the first miss. Levels
are never underestimated, and the probability of overestimation decays geometrically.

The filter is sharded, with each shard sized by its event count. An event sets a precomputed bit
pattern in one 64-bit word (Putze, Sanders and Singler, 2007), and a key's levels occupy consecutive
words, so a lookup touches one or two cache lines.
"""

from typing import NamedTuple

import numpy as np

from jobsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    mix_hashes,
    lengths_to_offsets,
    scale_hashes,
)

# Gives a false positive rate of about 1% per probe.
BITS_PER_EVENT = 12
BITS_SET = 5
MAX_LEVEL = 63
# The midpoint of each level's count range.
COUNT_BY_LEVEL = np.append(0, 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5)
KEYS_PER_BATCH = 1 << 15
# Number of levels to probe before dropping resolved keys. Must divide `MAX_LEVEL`.
LEVELS_PER_PASS = 3
_PATTERN_BITS = 14


def _generate_bit_patterns() -> np.ndarray:
    """Generate 64-bit masks with up to `BITS_SET` pseudorandom bits set."""
    seeds = np.arange(BITS_SET << _PATTERN_BITS, dtype=np.uint64).reshape(BITS_SET, -1)
    bit_positions = mix_hashes(mix_hashes(seeds * GOLDEN_RATIO_64)) >> np.uint64(58)
    return np.bitwise_or.reduce(np.uint64(1) << bit_positions)


_BIT_PATTERNS = _generate_bit_patterns()


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts)[1]


def split_keys(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each 64-bit key into a shard index and a 32-bit fingerprint used within that shard."""
    return scale_hashes(keys, shards), keys.astype(np.uint32)


def _locate_first_level(
    fingerprints: np.ndarray, words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's level-1 word index and hash for a shard of length ``words``."""
    hashes = mix_hashes(fingerprints * GOLDEN_RATIO_64)
    return scale_hashes(hashes, words - MAX_LEVEL), mix_hashes(hashes) | np.uint64(1)


def _advance_level_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the current level's bit masks and advance ``hashes`` to the next level in place."""
    masks = _BIT_PATTERNS[(hashes >> np.uint64(64 - _PATTERN_BITS)).view(np.int64)]
    hashes *= GOLDEN_RATIO_64
    return masks


def _allocate_shard(capacity: int = 0) -> np.ndarray:
    """Allocate a shard for ``capacity`` events, padded to fit all levels of a key in the last slot."""
    return np.zeros(1 + capacity * BITS_PER_EVENT // 64 + MAX_LEVEL, np.uint64)


def build_shard(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's word array from key fingerprints and their counts."""
    fingerprints = fingerprints[counts > 0]
    levels = quantise_counts(counts[counts > 0])
    words = _allocate_shard(int(levels.sum()))
    base_offsets, hashes = _locate_first_level(fingerprints, len(words))
    for level_offset in range(levels.max(initial=0)):
        np.bitwise_or.at(
            words[level_offset:], base_offsets, _advance_level_masks(hashes)
        )
        remaining = np.flatnonzero(levels > level_offset + 1)
        base_offsets = base_offsets[remaining]
        hashes = hashes[remaining]
        levels = levels[remaining]
    return words


class FrequencyFilter(NamedTuple):
    """A sharded log-frequency Bloom filter. Shard ``n`` is ``words[offsets[n] : offsets[n + 1]]``."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shards: list[np.ndarray]) -> "FrequencyFilter":
        shards = [words if len(words) else _allocate_shard() for words in shards]
        return cls(
            np.concatenate(shards),
            lengths_to_offsets(np.array([len(words) for words in shards])),
        )

    def levels(
        self, keys: np.ndarray, max_levels: np.ndarray | int = MAX_LEVEL
    ) -> np.ndarray:
        """Return each key's level, capped at ``max_levels``. Keys capped at 0 are not probed."""
        levels = np.zeros(len(keys), np.uint8)
        max_levels = np.broadcast_to(max_levels, len(keys))
        active_indices = np.flatnonzero(max_levels > 0)
        for start in range(0, len(active_indices), KEYS_PER_BATCH):
            batch_indices = active_indices[start : start + KEYS_PER_BATCH]
            levels[batch_indices] = np.minimum(
                self._probe(keys[batch_indices]), max_levels[batch_indices]
            )
        return levels

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        shard_ids, fingerprints = split_keys(keys, len(self.offsets) - 1)
        base_offsets, hashes = _locate_first_level(
            fingerprints, np.diff(self.offsets)[shard_ids]
        )
        base_offsets += self.offsets[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for pass_start in range(0, MAX_LEVEL, LEVELS_PER_PASS):
            all_hit = np.ones(len(active_indices), bool)
            hit_counts = np.full(len(active_indices), pass_start, np.uint8)
            for level_offset in range(pass_start, pass_start + LEVELS_PER_PASS):
                masks = _advance_level_masks(hashes)
                all_hit &= self.words[level_offset:][base_offsets] & masks == masks
                hit_counts += all_hit.view(np.uint8)
            levels[active_indices], remaining = hit_counts, np.flatnonzero(all_hit)
            if not len(remaining):
                break
            active_indices = active_indices[remaining]
            base_offsets = base_offsets[remaining]
            hashes = hashes[remaining]
        return levels
