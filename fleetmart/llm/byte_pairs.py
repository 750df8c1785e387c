"""Fast byte-pair encoding (BPE) with a vocabulary from the ``tokenizers`` library."""

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetmart.llm.batches import to_byte_buffer
from fleetmart.llm.segments import SegmentCache

LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_ALPHABET = [
    256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class BytePairEncoder:
    """Batch encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    The standard byte-level tokenizer never merges across word boundaries, so each distinct word is
    encoded once and cached. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        config = json.loads(tokenizer_json)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._splits_words = _is_plain_byte_level(config)
        self._segments = SegmentCache(self._encode_segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = (
            self._word_edges(data) if self._splits_words else np.zeros(0, bool)
        )
        return self._segments.encode(data, offsets, is_boundary)

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        """Mark safe split points: bytes that definitely end a word or precede its leading space."""
        is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
        is_non_space = data > ord(" ")
        for lead_byte in UNICODE_SPACE_LEAD_BYTES:
            is_non_space &= data != lead_byte
        is_boundary = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        is_boundary[:-1] |= (data[1:-1] == ord(" ")) & is_non_space[2:]
        for token in self._added:
            for match in re.finditer(re.escape(token), data):
                is_boundary[max(match.start() - 2, 0) : match.end()] = False
        return is_boundary

    def _encode_segment(self, segment: str) -> list[int]:
        if self._splits_words and LATIN_WORD.fullmatch(segment):
            byte_level_text = (
                segment.encode().decode("latin-1").translate(BYTE_ALPHABET)
            )
            return [token.id for token in self._merge(byte_level_text)]
        return self._tokenizer.encode(segment, add_special_tokens=False).ids


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or LATIN_WORD.fullmatch(token["content"] + "a")
            for token in config["added_tokens"]
        )
    )
