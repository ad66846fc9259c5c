"""Build the suffix array of a string collection column by column, using sequential file I/O.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (WABI 2012). Pass ``j`` inserts each string's suffix of length ``j``. A file
stores the suffixes inserted so far in sorted order, each with its preceding symbol (the
Burrows-Wheeler transform, BWT) and its longest common prefix (LCP) with the previous row. Each pass
scans that file once, merges in the new rows and writes the next file, while computing the insert
positions for the next pass. Only one chunk and a few numbers per string are held in memory.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from jobsieve.llm.arrays import lengths_to_offsets

# Precedes each string. Never occurs in valid UTF-8 and is excluded from common prefixes.
SEPARATOR = 0xFF
CHUNK_ROWS = 1 << 16
# ``suffix`` is an offset into the text, and ``symbol`` is the preceding symbol.
ROW_DTYPE = np.dtype(
    {"names": ["suffix", "lcp", "symbol"], "formats": ["i4", "i2", "u1"], "itemsize": 8}
)


class _RowChanges(NamedTuple):
    """Changes for the next file: inserts where ``suffix`` is nonzero, otherwise ``lcp`` updates."""

    row: np.ndarray
    lcp: np.ndarray
    suffix: np.ndarray


def iter_sorted_suffixes(
    text: np.ndarray, filesystem: FileSystem, chunk_rows: int = CHUNK_ROWS
) -> Iterator[np.ndarray]:
    """Yield all suffixes in sorted order, as chunks of `ROW_DTYPE` records.

    Each string in ``text`` must be preceded by `SEPARATOR` and be shorter than 32,768 symbols. Ties
    between suffixes are broken by string order. ``filesystem`` must be rooted at an empty directory.
    """
    ends = np.append(np.flatnonzero(text == SEPARATOR)[1:], len(text))
    changes = _RowChanges(np.arange(len(ends)), np.zeros(len(ends), np.int16), ends)
    num_passes = int(np.diff(ends, prepend=0).max())
    num_rows = 0
    filesystem.open_output_stream("0").close()
    for pass_index in range(num_passes):
        num_rows += np.count_nonzero(changes.suffix)
        extender = _SuffixExtender()
        with filesystem.open_input_stream(f"{pass_index}") as source:
            with filesystem.open_output_stream(f"{pass_index + 1}") as sink:
                for rows, is_inserted in _merge_changes(
                    source, changes, text, num_rows, chunk_rows
                ):
                    sink.write(rows.view(np.uint8))
                    extender.scan(rows, is_inserted)
        filesystem.delete_file(f"{pass_index}")
        changes = extender.changes(empty_suffixes=len(ends))
    with filesystem.open_input_stream(f"{num_passes}") as result_stream:
        while chunk := result_stream.read(chunk_rows * ROW_DTYPE.itemsize):
            yield np.frombuffer(chunk, ROW_DTYPE)
    filesystem.delete_file(f"{num_passes}")


def _merge_changes(
    source, changes: _RowChanges, text: np.ndarray, num_rows: int, chunk_rows: int
) -> Iterator:
    """Merge ``changes`` into ``source``, yielding each chunk with a mask of its inserted rows."""
    for start in range(0, num_rows, chunk_rows):
        rows = np.zeros(min(chunk_rows, num_rows - start), ROW_DTYPE)
        change_slice = slice(*np.searchsorted(changes.row, [start, start + len(rows)]))
        changed_indices = changes.row[change_slice] - start
        suffixes = changes.suffix[change_slice]
        insert_indices = changed_indices[suffixes > 0]
        suffixes = suffixes[suffixes > 0]
        is_inserted = np.zeros(len(rows), bool)
        is_inserted[insert_indices] = True
        existing_rows = source.read_buffer(
            (len(rows) - len(insert_indices)) * ROW_DTYPE.itemsize
        )
        rows.view(np.int64)[~is_inserted] = np.frombuffer(existing_rows, np.int64)
        rows["suffix"][insert_indices], rows["symbol"][insert_indices] = (
            suffixes,
            text[suffixes - 1],
        )
        rows["lcp"][changed_indices] = changes.lcp[change_slice]
        yield rows, is_inserted


class _SuffixExtender:
    """Scans a file to compute the changes from extending each new suffix by its preceding symbol.

    The extended suffix's row is the rank of that symbol in the BWT (the LF mapping). Its LCP is one
    plus the minimum LCP since the symbol's previous occurrence. The following suffix, which comes
    from the symbol's next occurrence, has its LCP updated in the same way.
    """

    def __init__(self):
        self.seen = np.zeros(SEPARATOR, np.int64)
        self.least_since = np.full(SEPARATOR, -1, np.int16)
        self.found = []

    def scan(self, rows: np.ndarray, is_inserted: np.ndarray) -> None:
        symbols = np.ascontiguousarray(rows["symbol"])
        symbol_order = np.argsort(symbols, kind="stable")
        offsets = symbols.searchsorted(
            np.arange(SEPARATOR + 1, dtype=np.uint8), sorter=symbol_order
        )
        symbol_order = symbol_order[: offsets[-1]]
        counts = np.diff(offsets)
        present_symbols = np.flatnonzero(counts)

        # A symbol's first row in this chunk may follow a row inserted in an earlier chunk.
        is_affected = is_inserted.take(symbol_order)
        is_affected[1:] |= is_affected[:-1].copy()
        is_affected[offsets[present_symbols]] = True
        affected_indices = np.flatnonzero(is_affected)
        row = symbol_order[affected_indices]
        symbol = symbols[row]
        rank = affected_indices - offsets[symbol]

        range_starts = np.where(rank > 0, symbol_order[affected_indices - 1] + 1, 0)
        tail_starts = symbol_order[offsets[present_symbols + 1] - 1] + 1
        min_lcps = _range_minima(
            rows["lcp"],
            np.concatenate([range_starts, tail_starts, [0]]),
            np.concatenate([row + 1, np.full(len(present_symbols) + 1, len(rows))]),
        )
        lcp = min_lcps[: len(row)]
        np.minimum(lcp, self.least_since[symbol], out=lcp, where=rank == 0)
        suffix = (rows["suffix"][row] - 1) * is_inserted[row]
        self.found.append((symbol, rank + self.seen[symbol], lcp + 1, suffix))
        self.seen += counts
        np.minimum(self.least_since, min_lcps[-1], out=self.least_since)
        self.least_since[present_symbols] = min_lcps[len(row) : -1]

    def changes(self, empty_suffixes: int) -> _RowChanges:
        symbol, rank, lcp, suffix = map(np.concatenate, zip(*self.found))
        row = empty_suffixes + lengths_to_offsets(self.seen)[symbol] + rank
        sort_order = np.argsort(symbol, kind="stable")
        return _RowChanges(row[sort_order], lcp[sort_order], suffix[sort_order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range, or the dtype's maximum for an empty range at the end."""
    padded = np.append(values, values.dtype.type(np.iinfo(values.dtype).max))
    # reduceat also reduces from each stop to the next start; descending order makes that free.
    descending_order = np.argsort(starts)[::-1]
    boundaries = np.column_stack(
        [starts[descending_order], stops[descending_order]]
    ).ravel()
    minima = np.empty(len(starts), values.dtype)
    minima[descending_order] = np.minimum.reduceat(padded, boundaries)[::2]
    return minima
