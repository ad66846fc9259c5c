"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998) in sorted hash arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobsieve.llm.arrays import factorize, lookup_sorted, concat_ranges
from jobsieve.llm.text import folded, hash_ngrams

# The lowest order is interpolated with a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16


class Level(NamedTuple):
    """One model order: P(n-gram) = discounted mass + context backoff * P(lower-order n-gram)."""

    grams: np.ndarray
    masses: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


class NgramBatch(NamedTuple):
    """A batch's ``distinct`` n-grams as rows, each occurrence's row index, and counts per text."""

    distinct: np.ndarray
    occurrences: np.ndarray
    per_text: np.ndarray


def extract_character_ngrams(texts: pa.Array, order: int) -> NgramBatch:
    """Extract the n-gram ending at each letter, mark and word end of the lowercased texts."""
    symbols, offsets = folded(texts, "LM", lead=order - 1)
    ngrams_per_text = np.diff(offsets) - (order - 1)
    starts = concat_ranges(offsets[:-1], ngrams_per_text)
    hashes, occurrences = factorize(hash_ngrams(symbols, order)[starts])
    distinct_starts = np.empty(len(hashes), np.int64)
    distinct_starts[occurrences] = starts
    return NgramBatch(
        symbols[distinct_starts[:, None] + np.arange(order)],
        occurrences,
        ngrams_per_text,
    )


def _hash_ngram_rows(ngrams: np.ndarray) -> np.ndarray:
    order = ngrams.shape[1]
    return (
        hash_ngrams(ngrams, order).ravel()
        if order
        else np.zeros(len(ngrams), np.uint64)
    )


def estimate_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Estimate model levels, lowest order first, from counts of distinct highest-order n-grams.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    """
    levels = []
    while ngrams.shape[1]:
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        contexts, context_indices = np.unique(
            _hash_ngram_rows(ngrams[:, :-1]), return_inverse=True
        )
        context_totals = np.bincount(context_indices, counts)
        masses = (counts - discount) / context_totals[context_indices]
        backoffs = discount * np.bincount(context_indices) / context_totals
        keys = _hash_ngram_rows(ngrams)
        sort_indices = np.argsort(keys)
        levels.append(
            Level(keys[sort_indices], masses[sort_indices], contexts, backoffs)
        )
        suffix_hashes = _hash_ngram_rows(ngrams[:, 1:])
        _, first_indices, counts = np.unique(
            suffix_hashes, return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return levels[::-1]


class NgramQueries:
    """Sorted distinct n-gram hashes for each order, precomputed for scoring against many models."""

    def __init__(self, ngrams: np.ndarray):
        suffixes = [ngrams[:, -order:] for order in range(1, ngrams.shape[1] + 1)]
        self.grams = [
            np.unique(_hash_ngram_rows(suffix), return_inverse=True)
            for suffix in suffixes
        ]
        self.contexts = [
            np.unique(_hash_ngram_rows(suffix[:, :-1]), return_inverse=True)
            for suffix in suffixes
        ]

    def bits(self, model: Sequence[Level]) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = 1 / ALPHABET_SIZE
        orders = zip(model, self.grams, self.contexts)
        for level, (ngrams, ngram_indices), (contexts, context_indices) in orders:
            mass = lookup_sorted(level.grams, level.masses, ngrams, 0)[ngram_indices]
            backoff = lookup_sorted(level.contexts, level.backoffs, contexts, 1)[
                context_indices
            ]
            probability = mass + backoff * probability
        return -np.log2(probability)
