import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairgate.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from pairgate.llm.queries import token_digests
from pairgate.llm.vocabulary import load_model
from tests.llm.helpers import (
    collect_by_id,
    make_documents_df,
    table,
    with_conflicting_columns,
)

fragments = st.sampled_from([*" ▁a=\r\né🧪語", "   ", "aa", "the", "<s>"])
texts = st.one_of(st.text(), st.lists(fragments, max_size=40).map("".join))
ids = (
    st.integers(0, 270)
    | st.integers(0, 31_999)
    | st.sampled_from([1, 2, 28_705, 229, 153])
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec()


@pytest.fixture(scope="module")
def library():
    return load_model()


@settings(deadline=None, max_examples=300)
@given(st.lists(texts, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(codec, library, batch):
    encoded = codec.encode(pa.array(batch), add_begin=True, add_end=True)
    assert encoded.to_pylist() == library.encode(batch, add_bos=True, add_eos=True)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(ids, max_size=12), min_size=1, max_size=5))
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, batch):
    decoded = codec.decode(pa.array(batch, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(token_ids) for token_ids in batch]


def test_encodes_long_unsplittable_words(codec, library):
    genome = "".join(random.Random(0).choices("acgt", k=30_000))
    batch = [
        "a" * 100_001,
        " " * 5_000 + "x",
        "ab" * 256,
        "=" * 513,
        genome,
        "語" * 9_000,
    ]
    assert codec.encode(pa.array(batch)).to_pylist() == library.encode(batch)


def test_report_matches_sentencepiece(spark, corpus, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    report = collect_by_id(token_digests(spark, str(corpus)))
    for doc in table(corpus, "documents"):
        token_ids = library.encode(doc["text"], add_eos=True)
        expected = (
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(library.decode(token_ids)),
        )
        assert report[doc["doc_id"]][1:] == expected


def test_round_trips_edge_case_rows(spark):
    input_texts = [
        None,
        "",
        "same",
        "same",
        " two  spaces\x00\n",
        "long text " * 600_000,
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(
            make_documents_df(spark, input_texts), "ids", "decoded"
        )
    )
    rows = collect_by_id(
        decode_pieces(encoded_df).selectExpr(
            "doc_id", "slice(ids, 1, 9) AS ids", "decoded"
        )
    )
    assert [rows[doc_id].decoded for doc_id in sorted(rows)] == [
        text or "" for text in input_texts
    ]
    assert rows[0].ids == rows[1].ids == [2]


def test_decodes_null_and_out_of_range_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([None],), ([-1, 2**40],)], "ids array<long>"
    )
    assert [row.decoded for row in decode_pieces(ids_df).collect()] == [
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
    ]


def test_handles_empty_input(spark):
    assert encode_pieces(make_documents_df(spark, []), decode=True).collect() == []
