"""Static range asymmetric numeral system (rANS) coding with interleaved states (Duda, 2013; Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i mod num_lanes``. Every lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so each vectorised step codes one symbol per lane.
"""

from __future__ import annotations

import numpy as np

from barriometer.llm.kernels.arrays import sizes_to_offsets

SCALE_BITS = 20
_STATE_LOWER_BOUND = 1 << 31
_SYMBOLS_PER_LANE, _MOST_LANES = 512, 4096


def quantise(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integer frequencies that sum to ``2 ** SCALE_BITS``, keeping positive counts positive."""
    is_present = counts > 0
    remaining_slots = (1 << SCALE_BITS) - int(is_present.sum())
    if remaining_slots < 0:
        raise ValueError(f"At most {1 << SCALE_BITS} different symbols can be coded.")
    frequencies = is_present + np.floor(
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies.astype("<u4")


class RansCoder:
    """Encodes and decodes blocks of symbols using a static frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.int64)
        self._first_slot = sizes_to_offsets(self._frequency)[:-1]
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_of_slot = np.repeat(symbols, self._frequency)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the decoder's initial states and word stream."""
        num_lanes = min(max(len(symbols) // _SYMBOLS_PER_LANE, 1), _MOST_LANES)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.int64)
        words = [np.empty(0, "<u4")]
        for start in reversed(range(0, len(symbols), num_lanes)):
            row = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(row)]
            frequency = self._frequency[row]
            renorm_lanes = np.flatnonzero(state >> (63 - SCALE_BITS) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << SCALE_BITS) + remainder + self._first_slot[row]
        return states.astype("<i8"), np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the states and words returned by :meth:`encode`."""
        states = states.astype(np.int64)
        symbols = np.empty(count, "<u4")
        words_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & ((1 << SCALE_BITS) - 1)
            row = symbols[start : start + len(state)] = self._symbol_of_slot[
                slot
            ].astype(np.intp)
            state[:] = (
                self._frequency[row] * (state >> SCALE_BITS)
                + slot
                - self._first_slot[row]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError(
                "The words do not lead back to the states that encoding began with."
            )
        return symbols
