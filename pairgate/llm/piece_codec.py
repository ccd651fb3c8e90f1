"""SentencePiece BPE encoding and decoding that matches the library's output exactly.

Each task splits a chunk of texts into words, applies BPE once per distinct word (see ``merges``)
and gathers the token ids. No shuffle is needed. The ``sentencepiece`` library is used only to load
and validate the model file.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pairgate.llm.batches import (
    iter_chunks,
    get_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    map_texts,
    to_struct_array,
)
from pairgate.llm.frames import column, expand_struct
from pairgate.llm.merges import NONE, MergeTable
from pairgate.llm.vocabulary import SPACE, load_model, read_vocabulary

_DECODE_CHUNK_IDS = 1 << 20

# Detects unsupported models: any normalisation or different word splitting changes its encoding.
_PROBE_TEXT = "  The \ufb01rst\u00a0unmistakable  cafe\u0301,\t12345 \U0001f9ea\n"

# Invalid UTF-8 bytes decode to these surrogates, each of which maps to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    text: Column | str = "text",
    add_begin: bool = False,
    add_end: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Add each text's token ``ids`` and, if ``decode`` is set, the round-tripped ``decoded`` text.

    Both replace columns of the same name. Every row, including duplicates, is encoded independently
    and without truncation. A null or empty text gets only the requested BOS and EOS ids. Ties
    between merges go to the leftmost. Empty input returns an empty DataFrame.
    """
    codec = PieceCodec(model_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts, add_begin, add_end)
        return (
            to_struct_array(ids=ids, decoded=codec.decode(ids))
            if decode
            else to_struct_array(ids=ids)
        )

    fields = "ids:array<int>,decoded:string" if decode else "ids:array<int>"
    return expand_struct(docs, map_texts(encode, f"struct<{fields}>", text))


def decode_pieces(
    df: DataFrame, model_path: str | None = None, ids: Column | str = "ids"
) -> DataFrame:
    """Decode each row's token ids into ``decoded``, replacing any column of that name.

    A null or empty list decodes to an empty string. A null or out-of-vocabulary id is treated as
    the unknown piece.
    """
    codec = PieceCodec(model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                codec.decode,
                iter_chunks(batch, batch.value_lengths(), _DECODE_CHUNK_IDS),
            )

    return df.withColumn("decoded", arrow_udf(decode, "string")(column(ids)))


class PieceCodec:
    """Encodes and decodes Arrow arrays using a byte-fallback BPE model without normalisation."""

    def __init__(self, model_path: str | None = None) -> None:
        vocabulary = read_vocabulary(model_path)
        self._merges = MergeTable(vocabulary)
        self._size = len(vocabulary.scores)
        self._unknown = vocabulary.unknown_id
        self._begin = vocabulary.begin_id
        self._end = vocabulary.end_id
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._is_control = np.isin(np.arange(self._size), vocabulary.control_ids)

        char_ids = {
            ord(text): piece for text, piece in vocabulary.ids.items() if len(text) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, NONE, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())

        # Store each id's bytes twice: as is, then without the dummy prefix space for a text's start.
        special = {
            piece: bytes([byte]) for byte, piece in enumerate(vocabulary.byte_ids)
        }
        special[self._unknown] = vocabulary.unknown_text.encode()
        regular = special | {
            piece: text.encode() for text, piece in vocabulary.ids.items()
        }
        stripped = {
            piece: text.removeprefix(b" ") for piece, text in regular.items()
        } | special
        piece_bytes = [
            table.get(piece, b"")
            for table in (regular, stripped)
            for piece in range(self._size)
        ]
        self._spellings = pa.array(piece_bytes, pa.binary())

        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != load_model(
            model_path
        ).encode([_PROBE_TEXT]):
            raise ValueError(
                "only BPE models that leave texts unnormalised are supported"
            )

    def encode(
        self, texts: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> pa.Array:
        unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE, " ")
        prefixed = pc.if_else(
            pc.equal(unescaped, ""), "", pc.binary_join_element_wise("", unescaped, " ")
        )
        data, offsets = get_byte_buffer(prefixed)

        # A word is a run of spaces plus everything up to the next space.
        is_word_start = np.append(data == ord(" "), True)
        is_word_start[1:] &= data != ord(" ")
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)

        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[word_offsets.searchsorted(offsets)]
        offset_shifts = np.arange(len(offsets))
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self._begin)
            offsets = offsets + offset_shifts
        if add_end:
            ids = np.insert(ids, offsets[1:], self._end)
            offsets = offsets + offset_shifts
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown).astype(
            np.int32
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_control = self._is_control[ids]

        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            non_control_positions.searchsorted(offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += self._size

        # A control id ends a run of byte pieces, so decode the segments between them separately.
        segment_offsets = np.union1d(offsets, np.flatnonzero(is_control))
        data, byte_offsets = get_byte_buffer(self._spellings.take(ids))
        segments = pa.array(
            map(
                _decode_utf8,
                _to_binary_array(data, byte_offsets[segment_offsets]).to_pylist(),
            ),
            pa.string(),
        )
        return pc.binary_join(
            to_list_array(segments, segment_offsets.searchsorted(offsets)), ""
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_byte_buffer(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]

        # Out-of-vocabulary characters fall back to byte pieces.
        positions = np.flatnonzero(is_lead_byte | (char_ids == NONE))
        symbols = np.where(char_ids == NONE, self._byte_ids[data], char_ids)[positions]
        is_word_start = np.zeros(len(data), bool)
        is_word_start[offsets[:-1]] = True
        pieces = self._merges.merge(symbols, is_word_start[positions])
        return to_list_array(
            pieces[pieces != NONE], positions[pieces != NONE].searchsorted(offsets)
        )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
