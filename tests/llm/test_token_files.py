"""Tests for token files: parity with the tokenizers library, round trips and corruption detection."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetmart.llm import queries, rans
from fleetmart.llm.batches import to_byte_buffer
from fleetmart.llm.byte_pairs import BytePairEncoder
from fleetmart.llm.segments import SegmentCache, get_vocabulary_path
from fleetmart.llm.token_files import read_token_files, write_token_files
from fleetmart.llm.token_format import (
    DOCUMENT_DTYPE,
    Block,
    encode_block,
    encode_file_header,
    read_file,
)
from tests.llm.corpus import sorted_rows, corpus, random_words

FRAGMENTS = [*" \n\t'.1aZé漢\xa0 \x1c\x85", "  ", "'s", "'ll", "word", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return get_vocabulary_path(queries.BYTE_PAIR_VOCABULARY)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_vocabulary_path(request.param)
    return BytePairEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


def expected_token_layout(rows, vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, max_size=4))
def test_ids_match_reference_tokenizer_on_full_texts(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_cache_eviction_does_not_change_results():
    cache = SegmentCache(lambda segment: list(segment.encode()), capacity=300)
    for seed in range(20):
        text = " ".join(random_words(seed, 20, 30))
        data, offsets = to_byte_buffer(pa.array([text]))
        assert cache.encode(data, offsets, data[1:] == 32).to_pylist() == [
            list(text.encode())
        ]


@pytest.mark.parametrize("length", [1, 511, 1025, 300_001])
@pytest.mark.parametrize("symbols", [1, 3, 70_000])
def test_rans_coding_is_lossless_and_close_to_entropy(length, symbols):
    ids = np.random.default_rng(0).zipf(1.3, length) % symbols
    counts = np.bincount(ids)
    table = rans.FrequencyTable.from_counts(counts)
    states, words = rans.encode(ids, table)
    assert (rans.decode(states, words, length, table) == ids).all()
    assert 8 * words.nbytes <= 1.02 * -np.log2(counts[ids] / length).sum()


def test_detects_bit_flips_and_truncation():
    block = Block(np.array([(7, True, 90)], DOCUMENT_DTYPE), np.arange(90) % 4)
    table = rans.FrequencyTable.from_counts(np.bincount(block.ids))
    data = encode_file_header(table) + encode_block(block, table)
    # Deliberately corrupt the file by flipping one bit at each byte offset in turn.
    bit_flipped = (
        data[:i] + bytes([data[i] ^ 1]) + data[i + 1 :] for i in range(len(data))
    )
    for corrupted in (*bit_flipped, data[:-1]):
        with pytest.raises(rans.CorruptDataError):
            list(read_file(io.BytesIO(corrupted)))


def test_files_contain_all_rows_in_order_and_decode_with_or_without_spark(
    spark, output, vocabulary
):
    rows = [(None, "no id"), (-5, None), (-4, ""), (-3, "twice"), (-3, "twice")]
    rows += [
        (doc_id, " ".join(random_words(doc_id, doc_id % 50))) for doc_id in range(400)
    ]
    rows.append((2**40, " ".join(random_words(0, 100_000))))
    expected = list(expected_token_layout(rows, vocabulary))

    write_token_files(
        corpus(spark, reversed(rows)), output, vocabulary, 2, block_bytes=1000
    )

    files = sorted(Path(output, "data").iterdir())
    blocks = [
        block for file in files for block in read_file(io.BytesIO(file.read_bytes()))
    ]
    assert len(blocks) > len(files) > 1
    assert np.concatenate([block.ids for block in blocks]).tolist() == [
        token for *_, ids in expected for token in ids
    ]
    files[0].with_name("left-by-a-lost-task.rans").write_bytes(files[0].read_bytes())
    assert sorted_rows(read_token_files(spark, output)) == sorted_rows(expected)


def test_empty_input_writes_complete_dataset(spark, no_documents, output, vocabulary):
    write_token_files(no_documents, output, vocabulary, 2)
    assert read_token_files(spark, output).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, output, vocabulary, 2)


def test_sample_round_trips_with_expected_offsets_and_checksums(
    spark, sample, documents, vocabulary
):
    rows = sorted(documents.select("doc_id", "text").collect())
    layout = expected_token_layout(rows, vocabulary)
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in layout
    ]
    assert sorted_rows(queries.token_id_files(spark, sample)) == sorted_rows(expected)
