"""Test encoding and decoding against the SentencePiece library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from wattledger.llm.piece_codec import (
    LibraryMismatchError,
    PieceCodec,
    apply_bpe_merges,
)
from wattledger.llm.pieces import (
    CHECK_EVERY,
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
)
from wattledger.runtime.frames import create_small_dataframe

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "the",
    "ing",
    "a",
    "=",
    "-",
    "é",
    "7",
    "<s>",
    "<0x41>",
    "中",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)
TOKEN_IDS = st.one_of(st.integers(0, 300), st.integers(0, 31_999))


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model, check_every=1000)


def test_bpe_merges_highest_scoring_pair_first_and_leftmost_on_ties():
    assert apply_bpe_merges("abc", {"ab": -2, "bc": -1}) == ["a", "bc"]
    assert apply_bpe_merges("aaa", {"aa": -1}) == ["aa", "a"]
    assert apply_bpe_merges("abcd", {"ab": -1, "cd": -2, "abcd": -9, "bc": -3}) == [
        "abcd"
    ]
    assert apply_bpe_merges("", {}) == []


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(codec, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(codec.library.encode, texts))
    assert codec.decode(encoded) == list(map(codec.library.decode, encoded.to_pylist()))


@settings(max_examples=300, deadline=None, database=None)
@given(encoded=st.lists(st.lists(TOKEN_IDS, max_size=6), min_size=1, max_size=5))
def test_decode_matches_sentencepiece(codec, encoded):
    decoded = codec.decode(pa.array(encoded, pa.list_(pa.int32())))
    assert decoded == list(map(codec.library.decode, encoded))


def test_raises_on_library_mismatch(model):
    faulty_codec = PieceCodec(model, check_every=1)
    faulty_codec.scores.clear()
    with pytest.raises(LibraryMismatchError):
        faulty_codec.encode(pa.array(["", "the"]))


def test_raises_on_mismatch_in_any_row_by_default(model):
    # Inject faults into both encoding and decoding.
    faulty_codec = PieceCodec(model, CHECK_EVERY)
    faulty_codec.scores.clear()
    faulty_codec._decode_one = lambda ids: ""
    for row_index in range(60):
        texts = [""] * row_index + ["the"]
        with pytest.raises(LibraryMismatchError):
            faulty_codec.encode(pa.array(texts))
        with pytest.raises(LibraryMismatchError):
            faulty_codec.decode(
                pa.array(map(faulty_codec.library.encode, texts), pa.list_(pa.int32()))
            )


def test_documents_round_trip_without_truncation(spark, codec):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 200_000), "ab" * 20_000, " " * 1001]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    token_ids = {text: codec.library.encode(text or "") for _, text in rows}
    encoded_df = encode_documents(documents(spark, rows), with_decoded=True)
    assert_same_rows(
        encoded_df,
        [(n, token_ids[text], len(token_ids[text]), text or "") for n, text in rows],
    )
    assert_same_rows(
        decode_documents(encoded_df), [(n, text or "") for n, text in rows]
    )


def test_handles_null_token_ids_and_empty_input(spark):
    encoded_df = create_small_dataframe(
        spark, [(1, None), (2, [None])], "doc_id long, token_ids array<int>"
    )
    assert_same_rows(decode_documents(encoded_df), [(1, ""), (2, "")])
    assert encode_documents(documents(spark, [])).isEmpty()
