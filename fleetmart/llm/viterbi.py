"""Streaming Viterbi segmentation of text into vocabulary pieces."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

MAX_CACHE_ENTRIES = 1 << 17
MAX_CACHED_MERGES = 1 << 20
NEG_INF = float("-inf")
UNKNOWN_PENALTY = 10.0


class Lattice:
    """Base class for finding the best path through the pieces that end at each character boundary.

    Each boundary stores one *step*: the last piece of the best path to it, which doubles as the
    backpointer, and that path's score. A future piece can only start within the longest suffix
    that is a prefix of some piece, so only those boundaries stay active, and their number is
    bounded by the maximum piece length. Whenever the window fills up, the active paths are traced
    back to their convergence point. The pieces before it are final, so they are yielded and dropped
    from the buffer. An out-of-vocabulary character becomes its own piece.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._beginnings = {""} | {
            piece[:end] for piece in scores for end in range(len(piece))
        }
        self._moves = _BoundedCache(self._move)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally as ``characters`` is consumed."""
        transitions = self._moves
        best_step = self._best_step
        steps = [("", 0.0)]
        suffix = ""
        flush_threshold = self._longest
        for character in characters:
            suffix, candidates = transitions[suffix + character]
            steps.append(best_step(steps, candidates))
            if len(steps) > flush_threshold:
                convergence_point = _find_convergence_point(steps, len(suffix))
                yield from _backtrack(steps, convergence_point)
                del steps[:convergence_point]
                flush_threshold = max(self._longest, 2 * len(steps))
        yield from _backtrack(steps, len(steps) - 1)

    def _best_step(
        self, steps: list[tuple], candidates: tuple[str, ...]
    ) -> tuple[str, float]:
        """Return the best step to a new boundary, given the pieces that end there, longest first."""
        raise NotImplementedError

    def _move(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a piece prefix, and the pieces that ``text`` ends with."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = (
            *(suffix for suffix in suffixes[:-2] if suffix in self._scores),
            text[-1],
        )
        return (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            candidates,
        )


class UnigramLattice(Lattice):
    """Unigram lattice that maximizes the sum of log probabilities. Ties prefer longer pieces."""

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def _best_step(
        self, steps: list[tuple], candidates: tuple[str, ...]
    ) -> tuple[str, float]:
        best = ("", NEG_INF)
        for piece in candidates:
            score = steps[-len(piece)][1] + self._scores.get(piece, self._unknown)
            if score > best[1]:
                best = (piece, score)
        return best


class MergeLattice(Lattice):
    """BPE lattice whose scores are merge priorities and whose best path is the BPE tokenization.

    Summing priorities would not reproduce the tokenization the model was trained on. However, a
    sequence is a valid BPE output if and only if every adjacent pair is unchanged when re-encoded
    in isolation; see Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023). A transition
    therefore scores zero for such pairs and negative infinity otherwise, so exactly one path
    reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._may_follow = _BoundedCache(
            lambda piece: _BoundedCache(partial(self._stay_apart, right=piece))
        )
        self._joins_tried = 0

    def _best_step(
        self, steps: list[tuple], candidates: tuple[str, ...]
    ) -> tuple[str, float]:
        for piece in candidates:
            if len(piece) == 1 or self._may_follow[piece][steps[-len(piece)][0]]:
                break
        return piece, 0.0

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` produces ``right`` as the last piece."""
        self._joins_tried += 1
        if self._joins_tried % MAX_CACHED_MERGES == 0:
            self._may_follow.clear()
        get_score = self._scores.get
        symbols = [*left, *right]
        priorities = [
            get_score(first + second, NEG_INF) for first, second in pairwise(symbols)
        ]
        while (max_priority := max(priorities, default=NEG_INF)) > NEG_INF:
            index = priorities.index(max_priority)
            symbols[index] += symbols.pop(index + 1)
            del priorities[index]
            if index > 0:
                priorities[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], NEG_INF
                )
            if index < len(priorities):
                priorities[index] = get_score(
                    symbols[index] + symbols[index + 1], NEG_INF
                )
        return symbols[-1] == right


class _BoundedCache(dict):
    """A cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: str):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def _find_convergence_point(steps: list[tuple], suffix_length: int) -> int:
    """Return the last boundary shared by all active paths."""
    frontier = set(range(len(steps) - 1 - suffix_length, len(steps)))
    while len(frontier) > 1:
        frontier.remove(last := max(frontier))
        frontier.add(last - len(steps[last][0]))
    return frontier.pop()


def _backtrack(steps: list[tuple], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(piece := steps[boundary][0])
        boundary -= len(piece)
    return pieces[::-1]
