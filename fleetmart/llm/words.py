"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fleetmart.llm.batches import (
    counts_to_offsets,
    to_binary_array,
    to_byte_buffer,
    enumerate_runs,
)

GOLDEN_RATIO = 0x9E3779B97F4A7C15
PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))


class Words:
    """The words in a batch of texts, defined as maximal runs of bytes matching ``is_word_byte``.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``bounds[t]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, is_word_byte: Callable = is_not_space):
        self.data, self.text_bounds = to_byte_buffer(texts)
        in_word = is_word_byte(self.data)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        run_idx, chunk_idx = enumerate_runs(extra_chunk_counts)
        word_idx = long_words[run_idx]
        offsets = 8 * chunk_idx + 8
        chunks = (
            windows[self.starts[word_idx] + offsets]
            & PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        chunks = mix64(mix64(chunks) + offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunks, counts_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of each sliding window of ``width`` values."""
    count = len(hashes) - width + 1
    if width == 1 or count <= 0:
        return hashes[: max(count, 0)]
    half = width // 2
    half_hashes = ngram_hashes(hashes, half)
    combined = (
        half_hashes[:count] * pow(GOLDEN_RATIO, half, 1 << 64)
        + half_hashes[half : half + count]
    )
    return combined * GOLDEN_RATIO + hashes[width - 1 :] if width % 2 else combined


def ngram_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each n-gram that lies within a single text."""
    text_indices, positions = enumerate_runs(
        np.maximum(np.diff(offsets) - width + 1, 0)
    )
    return text_indices, offsets[text_indices] + positions
