"""Word shingle sets, min-max hash signatures and exact intersection sizes for batches of text."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pairgate.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    dictionary_encode_words,
)

SKETCH_TYPE = "struct<n_shingles:bigint,fingerprint:binary,bands:array<bigint>>"

# Maximum number of cells in one set-by-shingle incidence matrix.
_MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    words = dictionary_encode_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad after each text so that a short text still forms one full-width shingle.
    positions = np.arange(len(words.codes)) + words.owners.astype(np.int64) * width
    padded = np.zeros(len(positions) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = hashes[words.codes]
    is_start = (padded[positions + width - 1] != 0) | (
        np.diff(words.owners, prepend=-1) != 0
    )
    shingles = _combine_hashes(
        [padded[k : len(padded) - width + k] for k in range(width)]
    )[positions[is_start]]

    text_ids = words.owners[is_start]
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_ids))):
        shingles[start:end].sort()
    is_first = np.diff(text_ids, prepend=-1) != 0
    is_first[1:] |= shingles[1:] != shingles[:-1]
    return to_list_array(
        shingles[is_first],
        lengths_to_offsets(np.bincount(text_ids[is_first], minlength=len(texts))),
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding that derives ``2 * groups`` bands from only ``groups * rows`` permutations.

    Under a permutation, the minima of two sets collide with probability equal to their Jaccard
    similarity, and so do the maxima. Each group of ``rows`` permutations yields one band of minima
    and one of maxima. The two are negatively correlated, so their false negative rate is lower than
    that of independent bands.
    """

    rows: int
    groups: int

    @classmethod
    def reaching(
        cls, threshold: float, rows: int, miss_probability: float
    ) -> "Banding":
        """Choose the fewest bands with at most ``miss_probability`` for a pair at ``threshold``."""
        band_miss_probability = 1 - threshold**rows
        num_bands = (
            math.log(miss_probability) / math.log(band_miss_probability)
            if band_miss_probability
            else 1
        )
        return cls(rows, math.ceil(num_bands / 2))

    def signatures(self, sets: pa.ListArray) -> np.ndarray:
        """Return the min and max hashes of non-empty sets, shaped (2, permutations, sets)."""
        starts = lengths_to_offsets(sets.value_lengths().to_numpy())[:-1]
        values = (sets.flatten().to_numpy() >> 32).astype(np.uint32)
        min_max = np.empty((2, self.groups * self.rows, len(sets)), np.uint32)
        for perm_idx in range(self.groups * self.rows):
            values *= np.uint32(xxhash.xxh32_intdigest(b"factor", perm_idx) | 1)
            values ^= np.uint32(xxhash.xxh32_intdigest(b"mask", perm_idx))
            np.minimum.reduceat(values, starts, out=min_max[0, perm_idx])
            np.maximum.reduceat(values, starts, out=min_max[1, perm_idx])
        return min_max

    def sketch(self, sets: pa.ListArray) -> pa.StructArray:
        """Return each set's size, 128-bit fingerprint and LSH band keys.

        An empty set has a null fingerprint and no band keys.
        """
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        values = sets.flatten().to_numpy()
        fingerprints = [
            xxhash.xxh3_128_digest(values[start:end]) if end > start else None
            for start, end in pairwise(lengths_to_offsets(sizes))
        ]
        non_empty = sets.filter(sizes > 0)
        bands = self.signatures(non_empty).reshape(
            2 * self.groups, self.rows, len(non_empty)
        )
        keys = _combine_hashes([bands[:, row] for row in range(self.rows)])
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(fingerprints, pa.binary()),
            bands=to_list_array(
                keys.T.ravel(), lengths_to_offsets((sizes > 0) * len(keys))
            ),
        )


def count_intersections(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of concatenated sets as a strictly upper triangular matrix.

    Frequent shingles are counted by matrix multiplication, and the rest pair by pair.
    """
    num_sets = len(sizes)
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_ids = np.repeat(np.arange(num_sets), sizes)[order]
    is_run_start = np.concatenate([[True], values[1:] != values[:-1]])
    shingle_ids = np.cumsum(is_run_start) - 1
    frequencies = np.bincount(shingle_ids)[shingle_ids]
    intersections = np.zeros((num_sets, num_sets), np.int32)

    is_frequent = frequencies > max(num_sets // 32, 1)
    rows = set_ids[is_frequent]
    columns = np.cumsum(is_run_start[is_frequent]) - 1
    block_width = max(_MATRIX_CELLS // num_sets, 1)
    block_starts = np.flatnonzero(np.diff(columns // block_width, prepend=-1))
    for start, end in pairwise([*block_starts, len(columns)]):
        incidence = np.zeros((num_sets, columns[end - 1] % block_width + 1), np.float32)
        incidence[rows[start:end], columns[start:end] % block_width] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)

    positions = np.flatnonzero(~is_frequent & ~is_run_start)
    distance = 1
    while len(positions):
        np.add.at(
            intersections.reshape(-1),
            set_ids[positions - distance] * num_sets + set_ids[positions],
            np.int32(1),
        )
        positions = positions[~is_run_start[positions - distance]]
        distance += 1
    return np.triu(intersections, 1)


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Combine aligned arrays element-wise into order-dependent 64-bit hashes."""
    state = np.zeros(parts[0].shape, np.uint64)
    for part in parts:
        state += part
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
    return state.view(np.int64)
