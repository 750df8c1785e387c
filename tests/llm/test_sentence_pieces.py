"""Tests for streaming Viterbi tokenization: parity with SentencePiece and encode/decode round trips."""

from itertools import chain, cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fleetmart.llm import queries
from fleetmart.llm.segments import get_vocabulary_path
from fleetmart.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from fleetmart.llm.viterbi import UnigramLattice
from tests.llm.corpus import sorted_rows, corpus, random_words

FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "▁",
    "the",
    "ing",
    "aaaa",
    "====",
    "é",
    "漢",
    "🙂",
    "\0",
    "<s>",
    "1",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
PIECE_SCORES = {
    "a": -3.0,
    "b": -2.5,
    "ab": -4.0,
    "ba": -4.25,
    "aba": -5.5,
    "bbab": -6.125,
    "aa": -7.0,
}


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_vocabulary_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(get_vocabulary_path(DEFAULT_MODEL)).read_bytes())


def best_segmentation_score(text):
    scores = (
        PIECE_SCORES[text[:end]] + best_segmentation_score(text[end:])
        for end in range(1, len(text) + 1)
        if text[:end] in PIECE_SCORES
    )
    return max(scores, default=0)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=4))
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(text_ids) for text_ids in ids.to_pylist()
    ]


@settings(deadline=None)
@given(st.text("ab", max_size=14))
def test_unigram_segmentation_is_optimal(text):
    pieces = list(UnigramLattice(PIECE_SCORES).pieces(text))
    assert "".join(pieces) == text
    assert sum(PIECE_SCORES[piece] for piece in pieces) == best_segmentation_score(text)


def test_emits_pieces_incrementally_from_unbounded_input():
    pieces = UnigramLattice(PIECE_SCORES).pieces(chain("?", cycle("bbab")))
    assert list(islice(pieces, 50)) == ["?"] + ["bbab"] * 49


def test_unigram_model_with_normalization_matches_sentencepiece(library):
    model = sentencepiece_model_pb2.ModelProto.FromString(
        library.serialized_model_proto()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1 - piece_id * 7919 % 4096 / 512
    model_bytes = model.SerializeToString()
    texts = [
        "  unbelievable   tokenization ",
        "größer als 漢 🙂",
        " ".join(random_words(0, 50)),
    ]
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert PieceCodec(model_bytes).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, library):
    long_text = " ".join(random_words(0, 100_000)) + "ab" * 50_000
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (None, " a\tb "),
        (4, "again"),
        (4, "again"),
    ]
    encoded_df = encode_documents(corpus(spark, rows))
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert sorted_rows(encoded_df) == sorted_rows(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )
    assert sorted_rows(decode_documents(encoded_df)) == sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decodes_null_control_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    rows = [
        (1, None),
        (2, [1, *word_ids, None, 2]),
        (3, [*word_ids, 99_999]),
        (4, [library["<0xFF>"]]),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    assert sorted_rows(decoded_df) == [(1, ""), (2, "word"), (3, "word ⁇ "), (4, "�")]


def test_encodes_sample_and_empty_input(
    spark, sample, documents, no_documents, library
):
    expected = [(row.doc_id, library.encode(row.text)) for row in documents.collect()]
    encoded_df = queries.sentencepiece_encoding(spark, sample)
    assert sorted_rows(encoded_df.select("doc_id", "ids")) == sorted_rows(expected)
    assert decode_documents(encode_documents(no_documents)).count() == 0
