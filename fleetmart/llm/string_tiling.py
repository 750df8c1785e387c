"""Greedy string tiling of two token sequences.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from fleetmart.llm.batches import counts_to_offsets, enumerate_runs
from fleetmart.llm.words import ngram_hashes


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start positions in the item and the document."""

    item_start: int
    doc_start: int
    length: int


class IndexedDocument:
    """A document's token hashes with a sorted index of seed n-grams, for matching many items."""

    def __init__(self, tokens: np.ndarray, min_match: int):
        seeds = ngram_hashes(tokens, min_match)
        self._tokens, self._min_match = tokens, min_match
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Return the ``greedy_string_tiling`` of ``item`` against the full document.

        Every tile consists of shared seeds, so only the passages they cover are searched. Passages
        are separated by a sentinel token absent from the item, so no match can span two of them.
        """
        positions = self._covered_by_seeds_of(item)
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        sentinel = np.setdiff1d(np.arange(len(item) + 1, dtype=item.dtype), item)[0]
        passages = np.insert(self._tokens[positions], gaps, sentinel)
        doc_positions = np.insert(positions, gaps, -1)
        return [
            tile._replace(doc_start=int(doc_positions[tile.doc_start]))
            for tile in greedy_string_tiling(item, passages, self._min_match)
        ]

    def _covered_by_seeds_of(self, item: np.ndarray) -> np.ndarray:
        seeds = np.unique(ngram_hashes(item, self._min_match))
        lower, upper = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        seed_idx, occurrence_idx = enumerate_runs(upper - lower)
        starts = self._starts[lower[seed_idx] + occurrence_idx]
        return np.unique(np.add.outer(starts, np.arange(self._min_match)))


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two sequences of token hashes with common runs of at least ``min_match`` tokens.

    The longest unmarked match is marked repeatedly, so tiles never overlap and may appear in any
    order in either sequence. Ties are broken by earliest start in ``item``, then in ``doc``. The
    longest match is found by binary search over the Karp-Rabin search length, which avoids
    enumerating pairs of positions in repetitive text.
    """
    item_seq = _MarkedSequence(item)
    doc_seq = _MarkedSequence(doc)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            doc_seq.windows(length)[1], item_seq.windows(length)[1]
        ).any()

    tiles, length = [], min(len(item), len(doc))
    while length >= min_match:
        tiles += _mark_matches(item_seq, doc_seq, length)
        candidate_lengths = range(
            min_match, min(length - 1, item_seq.unmarked(), doc_seq.unmarked()) + 1
        )
        length = min_match - 1 + bisect_left(candidate_lengths, True, key=has_no_match)
    return tiles


class _MarkedSequence:
    """A sequence of ``tokens`` with a mask of those not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self._free = np.ones(len(tokens), bool)

    def unmarked(self) -> int:
        return np.count_nonzero(self._free)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
        prefix_counts = counts_to_offsets(self._free)
        starts = np.flatnonzero(
            prefix_counts[length:] - prefix_counts[:-length] == length
        )
        return starts, ngram_hashes(self.tokens, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is entirely unmarked.

        Checking the endpoints is enough: earlier tiles are at least as long as the window, so any
        overlapping tile covers one of them.
        """
        return self._free[start] and self._free[start + length - 1]

    def mark(self, start: int, length: int) -> None:
        self._free[start : start + length] = False


def _mark_matches(
    item: _MarkedSequence, doc: _MarkedSequence, length: int
) -> list[Tile]:
    """Match each unmarked item window, in order, to the first equal unmarked document window."""
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.windows(
        length
    ), doc.windows(length)
    is_shared = np.isin(doc_hashes, item_hashes)
    doc_starts_by_hash = defaultdict(deque)
    tiles = []
    for j, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist(), strict=True
    ):
        doc_starts_by_hash[window_hash].append(j)
    for i, window_hash in zip(item_starts.tolist(), item_hashes.tolist(), strict=True):
        if window_hash not in doc_starts_by_hash or not item.is_free(i, length):
            continue
        candidates = doc_starts_by_hash[window_hash]
        item_window = item.tokens[i : i + length]
        while candidates and not doc.is_free(candidates[0], length):
            candidates.popleft()
        for j in candidates:
            if doc.is_free(j, length) and np.array_equal(
                item_window, doc.tokens[j : j + length]
            ):
                item.mark(i, length)
                doc.mark(j, length)
                tiles.append(Tile(i, j, length))
                break
    return tiles
