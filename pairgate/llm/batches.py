"""Helpers for processing text with NumPy inside Spark tasks, in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from pairgate.llm.frames import text_or_empty

# Processing a chunk uses about 40x its size in memory, which Spark does not manage.
CHUNK_BYTES = 1 << 20


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps each non-null, valid UTF-8 text to one value."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                func, iter_chunks(batch, pc.binary_length(batch), chunk_bytes)
            )
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply_in_chunks, result_type)(make_valid_utf8(text_or_empty(text)))


def iter_chunks(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield slices of ``values``. Each may exceed ``limit`` by less than its last value's size."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets into it."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in order: each word's index in ``distinct`` and its text's index."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def dictionary_encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the non-empty words, so each distinct word is processed only once."""
    encoded = word_lists.flatten().dictionary_encode()
    is_non_empty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    codes = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(word_lists), dtype=np.int32),
        word_lists.value_lengths().to_numpy(),
    )
    mask = is_non_empty[codes]
    code_map = np.cumsum(is_non_empty, dtype=np.int32) - 1
    return EncodedWords(
        encoded.dictionary.filter(is_non_empty),
        code_map[codes[mask]],
        text_indices[mask],
    )
