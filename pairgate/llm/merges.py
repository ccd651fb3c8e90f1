"""Vectorised byte-pair encoding (BPE) merges over flat arrays of symbols."""

import heapq

import numpy as np
import pandas as pd

from pairgate.llm.batches import lengths_to_offsets
from pairgate.llm.vocabulary import Vocabulary

NONE = -1

# Each round applies one merge per word, which takes quadratic time on an unsplittable word, such
# as a megabyte of one letter. Words longer than this use a heap to apply the same merges.
LONG_WORD = 512


class MergeTable:
    """Maps symbol pairs to their merged piece and merge rank; lower ranks are applied first."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        self._width = len(vocabulary.scores)
        pair_to_piece, adjacent = {}, set()
        for text, piece in ids.items():
            for split in range(1, len(text)):
                adjacent.add(ids[text[split - 1]] * self._width + ids[text[split]])
                if text[:split] in ids and text[split:] in ids:
                    pair_to_piece[
                        ids[text[:split]] * self._width + ids[text[split:]]
                    ] = piece
        self._pairs = pd.Index(list(pair_to_piece))
        self._adjacent = pd.Index(sorted(adjacent))
        # The last entry of each array is a sentinel, returned when indexing with NONE (-1).
        self._pieces = np.array([*pair_to_piece.values(), NONE], np.int32)
        ranks = np.unique(np.negative(vocabulary.scores), return_inverse=True)[1]
        self._ranks = np.append(ranks, self._width).astype(np.int64) << 32

    def merge(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Apply BPE merges within each word, using ``is_word_start`` as the word boundaries.

        Each resulting piece is stored at its first symbol's position; the rest hold ``NONE``.
        """
        # Characters that are never adjacent in any piece cannot merge, so split words between them.
        is_word_start = is_word_start.copy()
        is_word_start[1:] |= (
            self._adjacent.get_indexer(self._keys(symbols[:-1], symbols[1:])) == NONE
        )
        starts = np.flatnonzero(is_word_start)
        lengths = np.diff(starts, append=len(symbols))
        is_long = lengths > LONG_WORD
        in_short_word = np.repeat(~is_long, lengths)

        pieces = np.empty_like(symbols)
        pieces[in_short_word] = self._in_rounds(
            symbols[in_short_word], lengths[~is_long]
        )
        if is_long.any():
            pair_to_piece = dict(zip(self._pairs.tolist(), self._pieces.tolist()))
            for start, end in zip(starts[is_long], starts[is_long] + lengths[is_long]):
                pieces[start:end] = self._from_heap(
                    symbols[start:end].tolist(), pair_to_piece
                )
        return pieces

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._width + right

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pieces[self._pairs.get_indexer(self._keys(left, right))]

    def _in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each word's leftmost lowest-rank pair per round, skipping finished words."""
        pieces = np.full_like(symbols, NONE)
        positions = np.arange(len(symbols), dtype=np.int32)
        pair_pieces = self._piece_of(symbols, np.roll(symbols, -1))
        pair_pieces[np.cumsum(lengths) - 1] = NONE
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            sort_keys = self._ranks[pair_pieces] | np.arange(len(symbols))
            best_idx = np.minimum.reduceat(sort_keys, offsets[:-1]) & 0xFFFFFFFF
            can_merge = pair_pieces[best_idx] != NONE
            idx = best_idx[can_merge]

            symbols[idx], pair_pieces[idx] = pair_pieces[idx], NONE
            with_next = idx[idx + 2 < offsets[1:][can_merge]]
            with_prev = idx[idx > offsets[:-1][can_merge]]
            pair_pieces[with_next] = self._piece_of(
                symbols[with_next], symbols[with_next + 2]
            )
            pair_pieces[with_prev - 1] = self._piece_of(
                symbols[with_prev - 1], symbols[with_prev]
            )

            is_active = np.repeat(can_merge, lengths)
            pieces[positions[~is_active]] = symbols[~is_active]
            is_active[idx + 1] = False
            symbols = symbols[is_active]
            pair_pieces = pair_pieces[is_active]
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1
        return pieces

    def _from_heap(
        self, symbols: list[int], pair_to_piece: dict[int, int]
    ) -> list[int]:
        count = len(symbols)
        prev_idx = memoryview(np.arange(-1, count))
        next_idx = memoryview(np.arange(1, count + 1))
        ranks = memoryview(self._ranks)

        def get_merged_piece(idx: int) -> int:
            if idx < 0 or symbols[idx] == NONE or next_idx[idx] == count:
                return NONE
            return pair_to_piece.get(
                symbols[idx] * self._width + symbols[next_idx[idx]], NONE
            )

        heap = sorted(
            ranks[piece] | idx
            for idx in range(count)
            if (piece := get_merged_piece(idx)) != NONE
        )
        while heap:
            idx = (entry := heapq.heappop(heap)) & 0xFFFFFFFF
            if ranks[piece := get_merged_piece(idx)] | idx == entry:
                symbols[idx], symbols[next_idx[idx]] = piece, NONE
                next_idx[idx] = next_idx[next_idx[idx]]
                prev_idx[next_idx[idx]] = idx
                for changed_idx in (prev_idx[idx], idx):
                    if (piece := get_merged_piece(changed_idx)) != NONE:
                        heapq.heappush(heap, ranks[piece] | changed_idx)
        return symbols
