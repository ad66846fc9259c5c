"""Vectorised SentencePiece BPE encoding and decoding, backed by NumPy lookup tables."""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from jobsieve.llm.arrays import (
    get_byte_buffers,
    listed,
    lengths_to_offsets,
    packed,
    concat_ranges,
)
from jobsieve.llm.text import SPACE, to_code_points, pad_texts

SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int32).max
# Each vectorised round applies one merge per word, so longer words use a priority queue instead.
MAX_VECTORISED_WORD_LENGTH = 256
# Detects any normalisation other than escaping spaces and adding a leading space.
_NORMALISATION_PROBE = " A  Ａﬁ\t\n  "


@dataclass(frozen=True)
class PieceModel:
    """A BPE tokenizer. A symbol is a piece ID, or ``size`` plus an unknown character's code point."""

    size: int
    begin_id: int
    end_id: int
    symbol_of_point: np.ndarray
    id_of_byte: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_merged: np.ndarray
    surfaces: pa.Array
    is_control: np.ndarray

    @classmethod
    def from_bytes(cls, model_proto: bytes) -> "PieceModel":
        """Load a BPE model, which must have byte fallback and neither normalise nor join words."""
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        id_of_byte = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        expected = f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
        if (
            model.unk_id() in id_of_byte
            or model.normalize(_NORMALISATION_PROBE) != expected
            or any(" " in piece.lstrip(" ") for piece in pieces)
            or any(map(model.is_unused, ids))
        ):
            raise ValueError(
                "the model must have byte fallback, and keep texts and words as given"
            )

        left, right, merged = np.array(
            [
                (pieces[piece[:split]], pieces[piece[split:]], piece_id)
                for piece, piece_id in pieces.items()
                for split in range(1, len(piece))
                if piece[:split] in pieces and piece[split:] in pieces
            ]
        ).T
        characters = {
            ord(piece): piece_id
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        }
        if len(characters) + len(set(merged)) < len(pieces):
            raise ValueError(
                "the model has pieces that no merge makes, so it isn't plain BPE"
            )
        symbol_of_point = len(ids) + np.arange(0x110000, dtype=np.int32)
        symbol_of_point[list(characters)] = list(characters.values())
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in ids], return_inverse=True
        )[1]
        return cls(
            size=len(ids),
            begin_id=model.bos_id(),
            end_id=model.eos_id(),
            symbol_of_point=symbol_of_point,
            id_of_byte=id_of_byte,
            pairs=pd.Index(left << 32 | right),
            pair_ranks=np.append(ranks[merged], NO_MERGE),
            pair_merged=merged,
            surfaces=_build_decode_table(model, pieces, id_of_byte),
            is_control=np.array([model.is_control(piece_id) for piece_id in ids]),
        )

    def encode(
        self, texts: pa.Array, mark_ends: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as token IDs and offsets. Each distinct word in the batch is merged once."""
        padded = pad_texts(pc.replace_substring(texts, SPACE_MARK, " "), " ", "")
        data, offsets = get_byte_buffers(pc.if_else(pc.equal(texts, ""), texts, padded))
        # No piece has a space after a non-space character, so merges never cross these boundaries.
        is_word_start = np.append(data == SPACE, True)
        is_word_start[1:] &= data != SPACE
        is_word_start[offsets] = True
        bounds = np.flatnonzero(is_word_start)
        words = packed(data, bounds).dictionary_encode()

        code_points, word_offsets = to_code_points(
            words.dictionary.view(pa.large_string())
        )
        symbols, word_offsets = self._merge(
            self.symbol_of_point[code_points], word_offsets
        )
        ids_by_word = listed(*self._spell_unknown(symbols, word_offsets)).take(
            words.indices
        )
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(bounds, offsets)
        ].astype(np.int64)
        if not mark_ends:
            return ids, offsets
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        return ids, offsets + 2 * np.arange(len(offsets))

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge tables, or -1 (ranked `NO_MERGE`) if absent."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges within each word until none remain. Returns the symbols and offsets."""
        lengths = np.diff(offsets)
        result = np.full(len(symbols), -1, np.int32)
        is_short = lengths <= MAX_VECTORISED_WORD_LENGTH
        self._merge_in_rounds(
            symbols[np.repeat(is_short, lengths)],
            lengths[is_short],
            offsets[:-1][is_short],
            result,
        )
        for start, stop in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            result[start:stop] = self._merge_by_queue(symbols[start:stop].tolist())
        valid_idx = np.flatnonzero(result >= 0)
        return result[valid_idx], np.searchsorted(valid_idx, offsets)

    def _merge_in_rounds(self, symbols, lengths, out_offsets, result) -> None:
        """Merge the leftmost best-ranked pair of every word in each round.

        Finished words are written to ``result`` at their ``out_offsets``.
        """
        pairs = self._pair_numbers(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            pairs[offsets[1:] - 1] = -1
            rank_and_pos = self.pair_ranks[pairs] << 32 | np.arange(len(pairs))
            best = np.minimum.reduceat(rank_and_pos, offsets[:-1])
            finished = best >> 32 == NO_MERGE
            drop_mask = np.repeat(finished, lengths)
            result[concat_ranges(out_offsets[finished], lengths[finished])] = symbols[
                drop_mask
            ]

            pos = best[~finished] & 0xFFFFFFFF
            symbols[pos] = self.pair_merged[pairs[pos]]
            pairs[pos - 1] = self._pair_numbers(symbols[pos - 1], symbols[pos])
            pairs[pos] = self._pair_numbers(
                symbols[pos], symbols.take(pos + 2, mode="clip")
            )
            drop_mask[pos + 1] = True
            active_idx = np.flatnonzero(~drop_mask)
            symbols = symbols[active_idx]
            pairs = pairs[active_idx]
            lengths = lengths[~finished] - 1
            out_offsets = out_offsets[~finished]

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one long word in O(n log n). Symbols removed by a merge become -1."""
        end, queue = len(symbols), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def enqueue_pair(left: int, right: int) -> None:
            if left >= 0 and right < end:
                key = symbols[left] << 32 | symbols[right]
                if key in self.pairs:
                    pair = self.pairs.get_loc(key)
                    heapq.heappush(
                        queue, (self.pair_ranks.item(pair), left, right, key, pair)
                    )

        for pos in range(end):
            enqueue_pair(pos, pos + 1)
        while queue:
            _, left, right, key, pair = heapq.heappop(queue)
            if symbols[left] << 32 | symbols[right] == key:
                symbols[left], symbols[right] = self.pair_merged.item(pair), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_pair(prev_pos[left], left)
                enqueue_pair(left, next_pos[left])
        return symbols

    def _spell_unknown(self, symbols, offsets) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace each unknown character with its UTF-8 byte pieces."""
        is_unknown = symbols >= self.size
        code_points = (symbols[is_unknown] - self.size).astype("<u4")
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, widths)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self.size] = self.id_of_byte[utf8_bytes]
        return ids, lengths_to_offsets(widths)[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token IDs to text. Raises `ValueError` for an out-of-range ID."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"ids must lie between 0 and {self.size - 1}")
        surface_idx = ids.astype(np.int32)
        non_control_idx = np.flatnonzero(~self.is_control[ids])
        starts = np.searchsorted(non_control_idx, offsets)
        surface_idx[non_control_idx[starts[:-1][np.diff(starts) > 0]]] += self.size
        surface_idx[self._stray_bytes(ids, offsets)] = 2 * self.size
        data, bounds = get_byte_buffers(self.surfaces.take(surface_idx))
        return packed(data, bounds[offsets]).view(pa.large_string())

    def _stray_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte pieces that are not part of a valid UTF-8 sequence."""
        byte_of_id = np.zeros(self.size, np.uint8)
        byte_of_id[self.id_of_byte] = np.arange(256)
        delimited = np.insert(byte_of_id[ids], offsets, 0)
        sanitised = (
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        is_invalid = np.frombuffer(sanitised, np.uint8) != delimited
        return np.delete(is_invalid, offsets + np.arange(len(offsets)))


def _build_decode_table(
    model: SentencePieceProcessor, pieces: dict[str, int], id_of_byte
) -> pa.Array:
    """Return each ID's bytes in mid-text, then each ID's bytes at the start of a text, then U+FFFD."""
    inner_forms = [b""] * model.get_piece_size()
    inner_forms[model.unk_id()] = model.decode([model.unk_id()]).encode()
    for byte, piece_id in enumerate(id_of_byte):
        inner_forms[piece_id] = bytes([byte])
    start_forms = inner_forms.copy()
    for piece, piece_id in pieces.items():
        inner_forms[piece_id], start_forms[piece_id] = (
            piece.encode(),
            piece.removeprefix(" ").encode(),
        )
    return pa.array([*inner_forms, *start_forms, "�".encode()], pa.large_binary())
