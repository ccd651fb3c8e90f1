"""Int8-quantised vector tiles and the similarity join of a tile pair within a single task.

Each vector is L2-normalised, quantised to int8 codes and stored with the norm of its quantisation
error. For unit vectors with errors ``a`` and ``b``, the scaled dot product of the codes is within
``a + b + a * b`` of the cosine similarity (Cauchy-Schwarz). Each pair is therefore a definite
match, a definite non-match, or uncertain. Tasks return link counts, a spanning forest and
per-vector bitmaps of uncertain matches, never the pairs themselves.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pairgate.llm.components import merge_roots

TILE_SCHEMA = "cell string, tile long, tiles long, dim int, route int, vectors binary"
LINKS_SCHEMA = "id long, links long, root long"
SCREENED_SCHEMA = f"{LINKS_SCHEMA}, meeting string, slot long, doubts binary"

# Maximum number of dot products a task holds in memory at once.
_BLOCK_CELLS = 1 << 20

# Covers the floating-point rounding of scales, errors and scaled products.
_ROUNDING_TOLERANCE = 1e-6

_IDENTITY_FIELDS = ("id", "original", "copies")


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64, scaled by powers of two so no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalise the vectors and return their int8 codes, scales and quantisation error norms."""
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (np.abs(normalised).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(normalised / scales[:, None])
    return (
        codes.astype(np.int8),
        scales,
        np.linalg.norm(normalised - codes * scales[:, None], axis=1),
    )


def as_tile(table: pa.Table) -> pa.Table:
    """Quantise a tile's vectors and pack them into a single ``TILE_SCHEMA`` row."""
    header = table.select(["cell", "tile", "tiles", "dim", "route"])[:1]
    tile = np.empty(
        len(table), _vector_dtype(header["dim"][0].as_py(), header["route"][0].as_py())
    )
    for name in _IDENTITY_FIELDS:
        tile[name] = table[name]
    tile["earlier"].flat = table["earlier"].combine_chunks().flatten().to_numpy()
    vectors = to_scaled_matrix(table["vector"].combine_chunks())
    tile["codes"], tile["scale"], tile["error"] = quantise(vectors)
    return header.append_column("vectors", [[tile.tobytes()]])


def screen(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``SCREENED_SCHEMA`` rows for each tile pair's linked or uncertain vectors."""
    for batch in batches:
        for row in range(len(batch)):
            (pair,) = batch[row : row + 1].to_pylist()
            dtype = _vector_dtype(pair["dim"], pair["route"])
            left = np.frombuffer(pair["vectors"], dtype)
            is_self_join = pair["tile"] == pair["partner"]
            right = (
                left if is_self_join else np.frombuffer(pair["partner_vectors"], dtype)
            )
            yield _screen_tile_pair(
                left, right, threshold, "{cell} {tile} {partner}".format(**pair)
            )


def verify_uncertain_pairs(uncertain: pa.Table, threshold: float) -> pa.Table:
    """Resolve one tile pair's uncertain matches using double-precision cosine similarity."""
    uncertain = uncertain.sort_by("slot")
    vectors = to_scaled_matrix(uncertain["vector"].combine_chunks())
    slots = uncertain["slot"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    accumulator = _LinkAccumulator(uncertain)
    for row, bitmap in enumerate(uncertain["doubts"].to_pylist()):
        if bitmap:
            candidate_slots = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap, np.uint8))
            )
            candidates = slots.searchsorted(candidate_slots)
            cosines = (
                vectors[candidates] @ vectors[row] / (norms[candidates] * norms[row])
            )
            linked = candidates[cosines >= threshold]
            accumulator.add(np.full(len(linked), row), linked)
    return pa.table(accumulator.columns())


def _vector_dtype(dim: int, route: int) -> np.dtype:
    """Return the dtype of a tile's vectors; ``earlier`` holds their buckets on preceding routes."""
    quantised_fields = [("scale", "<f4"), ("error", "<f4"), ("codes", "i1", (dim,))]
    identity_fields = [(name, "<i8") for name in _IDENTITY_FIELDS]
    return np.dtype([*identity_fields, ("earlier", "<i4", (route,)), *quantised_fields])


class _LinkAccumulator:
    """Accumulates the links within one tile pair as per-vector counts and a spanning forest."""

    def __init__(self, vectors: np.ndarray | pa.Table) -> None:
        self._ids, self._originals, self._copies = (
            np.array(vectors[name]) for name in _IDENTITY_FIELDS
        )
        self._links = np.zeros(len(vectors), np.int64)
        self._roots = np.arange(len(vectors))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._roots = merge_roots(self._roots, left, right)

    def columns(self) -> dict[str, np.ndarray]:
        min_originals = self._originals.copy()
        np.minimum.at(min_originals, self._roots, self._originals)
        return {
            "id": self._ids,
            "links": self._links,
            "root": min_originals[self._roots],
        }


def _screen_tile_pair(
    left: np.ndarray, right: np.ndarray, threshold: float, pair_key: str
) -> pa.RecordBatch:
    """Count a tile pair's definite links and build bitmaps of uncertain matches in later slots."""
    vectors = left if left is right else np.concatenate([left, right])
    accumulator = _LinkAccumulator(vectors)
    uncertain_bitmaps = np.full(len(vectors), None)
    is_referenced = np.zeros(len(vectors), bool)
    for rows, columns, cosines in _iter_candidate_pairs(left, right, threshold):
        columns += len(vectors) - len(right)
        left_error = vectors["error"][rows]
        right_error = vectors["error"][columns]
        error_bound = (
            left_error + right_error + left_error * right_error + _ROUNDING_TOLERANCE
        )
        is_candidate = (rows < columns) & (cosines + error_bound >= threshold)
        for buckets in vectors["earlier"].T:
            is_candidate &= buckets[rows] != buckets[columns]
        is_definite = is_candidate & (cosines - error_bound >= threshold)
        accumulator.add(rows[is_definite], columns[is_definite])

        uncertain_slots, bitmap_rows = np.unique(
            rows[is_candidate & ~is_definite], return_inverse=True
        )
        bitmaps = np.zeros((len(uncertain_slots), len(vectors)), bool)
        bitmaps[bitmap_rows, columns[is_candidate & ~is_definite]] = True
        is_referenced |= bitmaps.any(axis=0)
        for slot, bitmap in zip(uncertain_slots, np.packbits(bitmaps, axis=1)):
            uncertain_bitmaps[slot] = bitmap.tobytes()

    uncertain_bitmaps[is_referenced & np.equal(uncertain_bitmaps, None)] = b""
    result = accumulator.columns() | {
        "meeting": pa.repeat(pair_key, len(vectors)),
        "slot": np.arange(len(vectors)),
        "doubts": pa.array(uncertain_bitmaps, pa.binary()),
    }
    return pa.record_batch(result).filter(
        (result["links"] > 0) | np.not_equal(uncertain_bitmaps, None)
    )


def _iter_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of pairs that could reach the threshold given the right tile's maximum error."""
    # Floating-point matrix routines multiply integers exactly while the sums fit the mantissa.
    exact_dtype = np.float32 if left["codes"].shape[1] * 127**2 < 2**24 else np.float64
    codes = right["codes"].astype(exact_dtype).T
    scales = right["scale"].astype(exact_dtype)
    max_error = float(right["error"].max())
    cutoffs = (
        threshold
        - left["error"] * (1 + max_error)
        - max_error
        - 2 * _ROUNDING_TOLERANCE
    ) / left["scale"]
    block_rows = max(_BLOCK_CELLS // len(right), 1)
    for start in range(0, len(left), block_rows):
        products = left["codes"][start : start + block_rows].astype(exact_dtype) @ codes
        products *= scales
        indices = np.flatnonzero(products >= cutoffs[start : start + block_rows, None])
        rows = start + indices // len(right)
        columns = indices % len(right)
        yield rows, columns, products.ravel()[indices].astype(np.float64) * left[
            "scale"
        ][rows]
