"""Vectorized tokenization and n-gram hashing for batches of text, using flat arrays."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from jobsieve.llm.arrays import GOLDEN_RATIO_64, get_byte_buffers, lengths_to_offsets

SPACE = 0x20
# Same seed as Spark's xxhash64, so hashes computed in Python and Spark match.
XXH64_SEED = 42
_SPANS_PER_BATCH = 1 << 14


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(text, texts.type) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and each text's offset into it."""
    joined = str(get_byte_buffers(texts)[0].data, "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def folded(
    texts: pa.Array, categories: str, lead: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised, lowercase code points and offsets, in the `to_code_points` format.

    Each run of characters outside the Unicode ``categories`` collapses to one space. Every text
    starts with ``lead`` spaces, and every word is followed by one space.
    """
    code_points, offsets = to_code_points(pad_texts(texts, " " * lead, " "))
    fold_table = np.zeros(max(128, code_points.max(initial=0) + 1), np.uint32)
    fold_table[:128] = fold_table[code_points[code_points > 127]] = SPACE
    for code_point in np.flatnonzero(fold_table):
        if unicodedata.category(chr(code_point))[0] in categories:
            fold_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = fold_table.take(code_points)
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1, None] + np.arange(lead)] = True
    return code_points[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def hash_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of every ``n`` consecutive tokens along the last axis."""
    num_ngrams = max(0, tokens.shape[-1] - n + 1)
    tokens = tokens.astype(np.uint64, copy=False)
    hashes = tokens[..., :num_ngrams] * GOLDEN_RATIO_64
    for offset in range(1, n):
        hashes += tokens[..., offset : offset + num_ngrams]
        hashes *= GOLDEN_RATIO_64
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each byte span."""
    raw = data.tobytes()
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
        spans = zip(starts[batch].tolist(), stops[batch].tolist())
        hashes[batch] = [
            xxh64_intdigest(raw[start:stop], XXH64_SEED) for start, stop in spans
        ]
    return hashes


class Words(NamedTuple):
    """A batch of tokenized texts.

    ``data[bounds[i] : bounds[i + 1]]`` holds word ``i`` and its trailing space. ``offsets`` gives
    the text boundaries as word indices.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = get_byte_buffers(pad_texts(pc.ascii_lower(texts), "", " "))
    is_whitespace = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
    keep_mask = ~is_whitespace
    keep_mask[1:] |= ~is_whitespace[:-1]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    data = data[keep_mask]
    word_ends = np.flatnonzero(is_whitespace[keep_mask])
    data[word_ends] = SPACE
    return Words(data, np.append(0, word_ends + 1), np.searchsorted(word_ends, offsets))
