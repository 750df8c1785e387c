"""Text features for the quality classifier: character class, word shape and repetition ratios."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fleetmart.llm.words import Words, ngram_hashes

STOPS, SHOUTS = ".,;:", "!?"
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": STOPS,
    "shouts": SHOUTS,
    "symbols": "".join(sorted(set(string.punctuation) - set(STOPS + SHOUTS))),
    "spaces": " \t",
    "line_ends": "\n",
}
WORD_FEATURES = (
    "repeats_previous_word",
    "repeated_words",
    "repeated_triples",
    "commonest_word",
    "short_words",
    "long_words",
    "starts_with_symbol",
    "ends_with_symbol",
    "brevity",
)
FEATURES = (*CHARACTER_CLASSES, *WORD_FEATURES)

CHARACTER_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for chars in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
IS_SYMBOL = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``FEATURES`` for each full text, and a mask of the texts that contain words.

    Each feature is the square root of a ratio. This keeps it between 0 and 1 regardless of text
    length, and stabilizes the variance across rare and common patterns.
    """
    words = Words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    shape_flags = np.stack(
        [
            lengths <= SHORT_WORD_BYTES,
            lengths >= LONG_WORD_BYTES,
            IS_SYMBOL[words.data[words.starts]],
            IS_SYMBOL[words.data[words.ends - 1]],
        ]
    )
    trigrams = ngram_hashes(hashes, 3)
    ratios = np.zeros((len(texts), len(FEATURES)))
    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if start == end:
            continue
        text_bytes = words.data[words.text_bounds[row] : words.text_bounds[row + 1]]
        repeat_counts = _count_repetitions(
            hashes[start:end], trigrams[start : max(start, end - 2)]
        )
        word_ratios = np.array(
            [*repeat_counts, *shape_flags[:, start:end].sum(1), 1]
        ) / (end - start)
        byte_ratios = (
            np.bincount(text_bytes, minlength=256)
            @ CHARACTER_CLASS_MATRIX
            / len(text_bytes)
        )
        ratios[row] = np.concatenate([byte_ratios, word_ratios])
    return np.sqrt(ratios).astype(np.float32), words.counts > 0


def _count_repetitions(
    word_hashes: np.ndarray, trigrams: np.ndarray
) -> tuple[int, int, int, int]:
    """Count repeats of the previous word, any word, any trigram and the most frequent word."""
    counts = np.unique(word_hashes, return_counts=True)[1]
    trigrams = np.sort(trigrams)
    return (
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        len(word_hashes) - len(counts),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
        counts.max() - 1,
    )
