"""Subword segmentation lattices for computing word likelihoods and expected piece counts.

The forward algorithm takes one step per byte of the longest word in a batch, and text written
without spaces has very long words. These are split into short spans. At each split point, a
segmentation has either a piece boundary or exactly one crossing piece, so chaining the per-span
sums gives the exact sum for the word.
"""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pairgate.llm.batches import iter_chunks, get_byte_buffer, lengths_to_offsets
from pairgate.llm.vocabulary import Vocabulary

# Approximate distance between split points in a long word. Does not affect results.
SPAN_BYTES = 512

# Maximum number of bytes whose edges are held in memory at once.
_GRAPH_BYTES = 1 << 17

# Indices of a lattice's last two factors, which have probabilities 1 and 0.
_BREAK, _IMPOSSIBLE = -2, -1

# Sentinel after each span in a graph. It never occurs in UTF-8, so no piece can cross it.
_STOP_BYTE = 0xFF


class PieceTrie:
    """Byte-level trie of a vocabulary's pieces, including its byte-fallback pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = {
            bytes([byte]): piece
            for byte, piece in enumerate(vocabulary.byte_ids[:_STOP_BYTE])
        }
        ids |= {text.encode(): piece for text, piece in vocabulary.ids.items()}
        prefixes = sorted(
            {text[:end] for text in ids for end in range(1, len(text) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(vocabulary.scores)
        self.longest = max(map(len, ids))
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._pieces = np.array([ids.get(prefix, -1) for prefix in prefixes])

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece that occurs in ``data``, shortest first."""
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        by_length = []
        while len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + len(by_length)])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            pieces = self._pieces[nodes]
            match_starts = starts[pieces >= 0]
            by_length.append(
                (match_starts, match_starts + len(by_length) + 1, pieces[pieces >= 0])
            )
        return tuple(map(np.concatenate, zip(*by_length)))


class Lattice:
    """Segmentation lattice for a batch of words of any length, each prefixed with a space.

    A word's probability is built from factors, indexed in this order: pieces, short words, then
    the distinct spans of long words. A long word is a chain of matrices of factor indices.
    """

    def __init__(
        self, words: pa.Array, trie: PieceTrie, span_bytes: int = SPAN_BYTES
    ) -> None:
        prefixed = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"")
        self._trie = trie
        self._short = pc.binary_length(prefixed).to_numpy() <= 2 * span_bytes
        self._word_factors = slice(trie.size, trie.size + self._short.sum())
        span_indices = {}

        def get_factor_index(span: bytes) -> int:
            return span_indices.setdefault(
                span, self._word_factors.stop + len(span_indices)
            )

        self._chains = {
            idx: list(
                _iter_transition_matrices(
                    prefixed[idx].as_py(), trie, span_bytes, get_factor_index
                )
            )
            for idx in np.flatnonzero(~self._short)
        }
        long_word_spans = pa.array(list(span_indices), pa.binary())
        self._spans = pa.concat_arrays([prefixed.filter(self._short), long_word_spans])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations.

        The last axis indexes pieces in the input and words in the output; other axes are preserved.
        """
        factors = self._factors(log_probabilities)
        totals = np.empty((*factors.shape[:-1], len(self._short)))
        totals[..., self._short] = factors[..., self._word_factors]
        for idx, matrices in self._chains.items():
            totals[..., idx] = _forward_sums(matrices, factors)[-1][..., 0]
        return totals

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their probability."""
        factors = self._factors(log_probabilities)
        factor_counts = np.zeros(len(factors))
        factor_counts[self._word_factors] = word_counts[self._short]
        for idx, matrices in self._chains.items():
            state_counts = word_counts[idx]
            sums = _forward_sums(matrices, factors)
            for matrix, prev_sums, next_sums in reversed(
                list(zip(matrices, sums, sums[1:]))
            ):
                transition_counts = state_counts * np.exp(
                    prev_sums[:, None] + factors[matrix] - next_sums
                )
                np.add.at(factor_counts, matrix, transition_counts)
                state_counts = transition_counts.sum(axis=1)

        piece_counts, remaining_counts = np.split(factor_counts, [self._trie.size])
        for graph in self._graphs():
            span_counts, remaining_counts = np.split(remaining_counts, [graph.spans])
            piece_counts += graph.expected_counts(log_probabilities, span_counts)
        return piece_counts

    def _graphs(self) -> Iterator["_Graph"]:
        for spans in iter_chunks(
            self._spans, pc.binary_length(self._spans), _GRAPH_BYTES
        ):
            yield _Graph(spans, self._trie)

    def _factors(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Compute the log-probabilities of all factors from those of the pieces."""
        span_log_probs = (
            np.apply_along_axis(graph.log_likelihoods, -1, piece_log_probs)
            for graph in self._graphs()
        )
        constants = np.broadcast_to([0, -np.inf], (*piece_log_probs.shape[:-1], 2))
        return np.concatenate([piece_log_probs, *span_log_probs, constants], axis=-1)


class _Graph:
    """DAG over a batch of short spans, with a node per byte boundary and an edge per piece."""

    def __init__(self, spans: pa.Array, trie: PieceTrie) -> None:
        data, offsets = get_byte_buffer(spans)
        data = np.insert(data, offsets[1:], _STOP_BYTE)
        offsets = offsets + np.arange(len(offsets))
        depths = (
            np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        ).astype(np.int16)
        self.spans = len(spans)
        self._nodes = len(data)
        self._last_nodes = offsets[1:] - 1

        # Each step holds the edges ending at the same depth in their spans, and their end nodes.
        starts, ends, pieces = trie.matches(data)
        order = np.argsort(depths[ends], kind="stable")
        self._steps = []
        for low, high in pairwise(lengths_to_offsets(np.bincount(depths[ends])[1:])):
            start, end, piece = (
                values[order[low:high]] for values in (starts, ends, pieces)
            )
            self._steps.append((start, end, piece, end[end - start == 1]))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._forward(log_probabilities)[self._last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, span_counts: np.ndarray
    ) -> np.ndarray:
        forward = self._forward(log_probabilities)
        node_counts = np.zeros(self._nodes)
        piece_counts = np.zeros(len(log_probabilities))
        node_counts[self._last_nodes] = span_counts
        for start, end, piece, _ in reversed(self._steps):
            edge_counts = node_counts[end] * np.exp(
                forward[start] + log_probabilities[piece] - forward[end]
            )
            node_counts[start] += edge_counts
            np.add.at(piece_counts, piece, edge_counts)
        return piece_counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm, computing each node's sum relative to the previous node's."""
        forward = np.zeros(self._nodes)
        sums = np.zeros(self._nodes)
        for start, end, piece, nodes in self._steps:
            path_log_probs = forward[start] + log_probabilities[piece]
            np.add.at(sums, end, np.exp(path_log_probs - forward[end - 1]))
            forward[nodes] = forward[nodes - 1] + np.log(sums[nodes])
        return forward


def _iter_transition_matrices(
    word: bytes,
    trie: PieceTrie,
    span_bytes: int,
    get_factor_index: Callable[[bytes], int],
) -> Iterator[np.ndarray]:
    """Yield alternating matrices: the spans up to a split point, then the transitions across it."""
    span_starts, final_transition = [0], {(len(word), len(word)): _BREAK}
    for transitions in chain(
        _iter_split_points(word, trie, span_bytes), [final_transition]
    ):
        span_ends, next_starts = (
            sorted(set(positions)) for positions in zip(*transitions)
        )
        yield np.array(
            [
                [get_factor_index(word[start:end]) for end in span_ends]
                for start in span_starts
            ]
        )
        yield np.array(
            [
                [transitions.get((start, end), _IMPOSSIBLE) for end in next_starts]
                for start in span_ends
            ]
        )
        span_starts = next_starts


def _iter_split_points(
    word: bytes, trie: PieceTrie, span_bytes: int
) -> Iterator[dict[tuple[int, int], int]]:
    """Yield each split point's ``_BREAK`` transition and crossing pieces, keyed by (start, end).

    Each split point is the position crossed by the fewest pieces in the middle third of a window.
    """
    width = 3 * trie.longest + 1
    stride = max(span_bytes, width)
    window_starts = np.arange(stride, len(word) - stride, stride)
    for offset in range(0, len(window_starts), _GRAPH_BYTES // width):
        positions = window_starts[
            offset : offset + _GRAPH_BYTES // width, None
        ] + np.arange(width)
        windows = np.frombuffer(word, np.uint8)[positions]
        windows[:, -1] = _STOP_BYTE
        starts, ends, pieces = trie.matches(windows.ravel())
        start_counts, end_counts = (
            np.bincount(indices, minlength=windows.size)
            for indices in (starts + 1, ends)
        )
        crossing_counts = np.cumsum(start_counts - end_counts).reshape(windows.shape)
        splits = positions[:, trie.longest] + crossing_counts[
            :, trie.longest : 2 * trie.longest
        ].argmin(1)

        transitions = [{(split, split): _BREAK} for split in splits.tolist()]
        window_ids, starts, ends = (
            starts // width,
            positions.flat[starts],
            positions.flat[ends],
        )
        crosses_split = (starts < splits[window_ids]) & (splits[window_ids] < ends)
        for window_id, start, end, piece in np.c_[window_ids, starts, ends, pieces][
            crosses_split
        ].tolist():
            transitions[window_id][start, end] = piece
        yield from transitions


def _forward_sums(matrices: list[np.ndarray], factors: np.ndarray) -> list[np.ndarray]:
    """Return a chain's forward log-probabilities before each matrix and after the last."""
    sums = [np.zeros((*factors.shape[:-1], 1))]
    for matrix in matrices:
        sums.append(
            np.logaddexp.reduce(sums[-1][..., None] + factors[..., matrix], axis=-2)
        )
    return sums
