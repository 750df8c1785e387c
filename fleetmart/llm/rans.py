"""A static rANS (range asymmetric numeral systems) entropy coder with interleaved states.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Symbol ``i`` belongs to lane ``i % num_lanes``. All lanes share one stream of 32-bit words and
advance in lockstep, so NumPy can vectorise over a whole row of symbols.
"""

from functools import cached_property

import numpy as np

PRECISION_BITS = 20
WORD_BITS = 32
STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 2048
SYMBOLS_PER_LANE = 512


class CorruptDataError(ValueError):
    """Raised when stored data fails an integrity check."""


class FrequencyTable:
    """Ascending ``symbols`` and their ``frequencies``, which sum to ``2 ** PRECISION_BITS``."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols = symbols
        self.frequencies = frequencies
        self.widths = np.zeros(symbols[-1] + 1, np.uint64)
        self.widths[symbols] = frequencies
        self.starts = np.cumsum(self.widths) - self.widths

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise symbol counts, giving every observed symbol a frequency of at least 1."""
        symbols = np.flatnonzero(counts)
        free_slots = (1 << PRECISION_BITS) - len(symbols)
        if free_slots < 0:
            raise ValueError("too many distinct symbols")
        frequencies = 1 + counts[symbols] * free_slots // counts.sum()
        frequencies[frequencies.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(symbols, frequencies)

    @cached_property
    def symbol_in_slot(self) -> np.ndarray:
        """Slot-to-symbol lookup table for decoding."""
        downcast_symbols = self.symbols.astype(np.min_scalar_type(self.symbols[-1]))
        return np.repeat(downcast_symbols, self.frequencies)


def encode(symbols: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``symbols`` in reverse order, returning the final lane states and the word stream."""
    num_lanes = int(np.clip(len(symbols) // SYMBOLS_PER_LANE, 1, MAX_LANES))
    states = np.full(num_lanes, STATE_LOWER_BOUND, np.uint64)
    word_chunks = [np.zeros(0, np.uint32)]
    for start in reversed(range(0, len(symbols), num_lanes)):
        row = symbols[start : start + num_lanes].astype(np.intp)
        state = states[: len(row)]
        frequency = table.widths[row]
        renorm_lanes = np.flatnonzero(state >> (63 - PRECISION_BITS) >= frequency)
        word_chunks.append(state[renorm_lanes].astype(np.uint32))
        state[renorm_lanes] >>= WORD_BITS
        quotient = state // frequency
        state += quotient * ((1 << PRECISION_BITS) - frequency) + table.starts[row]
    return states, np.concatenate(word_chunks[::-1])


def decode(
    states: np.ndarray, words: np.ndarray, count: int, table: FrequencyTable
) -> np.ndarray:
    """Decode ``count`` symbols from the states and words produced by ``encode``."""
    states = states.copy()
    symbols = np.empty(count, np.int32)
    offset = 0
    for start in range(0, count, len(states)):
        state = states[: count - start]
        slot = state & ((1 << PRECISION_BITS) - 1)
        row = table.symbol_in_slot[slot.view(np.int64)].astype(np.intp)
        symbols[start : start + len(row)] = row
        state[:] = (
            table.widths[row] * (state >> PRECISION_BITS) + slot - table.starts[row]
        )
        renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
        if offset + len(renorm_lanes) > len(words):
            raise CorruptDataError("the stream ends too early")
        state[renorm_lanes] = (
            state[renorm_lanes] << WORD_BITS
            | words[offset : offset + len(renorm_lanes)]
        )
        offset += len(renorm_lanes)
    if offset != len(words) or (states != STATE_LOWER_BOUND).any():
        raise CorruptDataError("decoding does not end where encoding began")
    return symbols
