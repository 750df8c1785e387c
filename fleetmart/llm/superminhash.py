"""Word shingles and their SuperMinHash signatures.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from fleetmart.llm.batches import counts_to_offsets
from fleetmart.llm.words import GOLDEN_RATIO, Words, ngram_hashes, ngram_starts, mix64

EMPTY_SLOT = np.iinfo(np.uint64).max
FRACTION_BITS = 32


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of text indices and shingle hashes."""
    hashes, offsets = _pad_short_texts(words.hashes(), words.counts, width)
    text_indices, starts = ngram_starts(offsets, width)
    return _deduplicate_shingles(text_indices, ngram_hashes(hashes, width)[starts])


def encode_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_shingles``, but return collision-free dictionary ids instead of hashes."""
    word_ids, offsets = _pad_short_texts(
        _dictionary_encode(words.strings()) + 1, words.counts, width
    )
    text_indices, starts = ngram_starts(offsets, width)
    shingles = word_ids[starts]
    for position in range(1, width):
        shingles = _dictionary_encode(
            pa.array(shingles << 32 | word_ids[starts + position])
        )
    return _deduplicate_shingles(text_indices, shingles)


def compute_signatures(
    set_ids: np.ndarray, hashes: np.ndarray, n_sets: int, n_slots: int
) -> np.ndarray:
    """Compute a signature of ``n_slots`` values per set, given each element's set id and hash.

    Each element seeds a Fisher-Yates shuffle of the slots and generates a candidate value for the
    slot at rank ``j``: ``j`` plus a random fraction. Each slot keeps its minimum. An element has
    only one candidate per rank, so it rarely supplies the minimum of two slots, which reduces the
    variance. Ranks are processed in order, and a set terminates early once all its slots are
    filled, because later ranks cannot produce smaller values.
    """
    signatures = np.full((n_sets, n_slots), EMPTY_SLOT)
    fractions, swap_indices = _draw_random_values(hashes, 0, n_slots)
    np.minimum.at(signatures.reshape(-1), set_ids * n_slots + swap_indices, fractions)

    # Large sets are complete after rank 0, so only allocate permutation state for the rest.
    is_active = (signatures.max(axis=1) == EMPTY_SLOT)[set_ids]
    set_ids = set_ids[is_active]
    hashes = hashes[is_active]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(set_ids)
    )
    offsets = np.arange(len(set_ids)) * n_slots
    permutations[offsets + swap_indices[is_active]] = 0
    for rank in range(1, n_slots):
        if not len(set_ids):
            break
        fractions, swap_indices = _draw_random_values(hashes, rank, n_slots)
        slots = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * n_slots + slots,
            fractions + (rank << FRACTION_BITS),
        )
        is_active = (signatures.max(axis=1) == EMPTY_SLOT)[set_ids]
        set_ids = set_ids[is_active]
        hashes = hashes[is_active]
        offsets = offsets[is_active]
    return signatures


def _draw_random_values(
    hashes: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's random fraction for ``rank`` and a swap index in ``[rank, n_slots)``."""
    random_bits = mix64(hashes + (rank * GOLDEN_RATIO) % (1 << 64))
    swap_offsets = ((random_bits & 0xFFFFFFFF) * (n_slots - rank)) >> 32
    return random_bits >> (64 - FRACTION_BITS), swap_offsets.view(np.int64) + rank


def _pad_short_texts(
    values: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad non-empty texts that have too few words to form a shingle."""
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    return np.insert(
        values, np.repeat(np.cumsum(counts), padding), 0
    ), counts_to_offsets(counts + padding)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _deduplicate_shingles(
    text_indices: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = np.diff(text_indices, prepend=-1) != 0
    for start, end in pairwise([*np.flatnonzero(is_first).tolist(), len(text_indices)]):
        shingles[start:end].sort()
    is_first[1:] |= shingles[1:] != shingles[:-1]
    return text_indices[is_first], shingles[is_first]
