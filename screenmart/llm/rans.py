"""Static, interleaved range asymmetric numeral system (rANS) entropy coding (Duda 2013; Giesen 2014).

Symbol ``i`` of a block is assigned to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so a single vectorized operation advances every lane by one symbol.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

SYMBOLS_PER_LANE = 512
_WORD_BITS = 32
_MIN_STATE = 1 << 31


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies, normalized to sum to a power of two."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize the counts to about 16 slots per symbol, reserving at least one for every observed symbol."""
        n_slots = 16 << max(len(counts) - 1, 255).bit_length()
        is_observed = counts > 0
        frequencies = (
            counts / max(counts.sum(), 1) * (n_slots - is_observed.sum())
        ).astype(np.int64) + is_observed
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def _slot_bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32),
            self.frequencies.astype(np.int64),
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block and return the final lane states, which initialize the decoder, and the word stream."""
        frequencies = self.frequencies[symbols]
        first_slots = self._first_slots[symbols]
        if not frequencies.all():
            raise ValueError("A symbol has no frequency in the table")
        n_lanes = len(symbols) // SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _MIN_STATE, "<u8")
        words = [np.empty(0, "<u4")]
        for start in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[start : start + n_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> 63 - self._slot_bits >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._slot_bits)
                + remainder
                + first_slots[start : start + n_lanes]
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, initial_states: np.ndarray, words: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode a block of ``count`` symbols. Raise ``ValueError`` unless words and states are consumed exactly."""
        states = initial_states.copy()
        symbols = np.empty(count, "<u4")
        offset = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (1 << self._slot_bits) - 1
            symbol = self._symbol_of_slot[slot.view(np.int64)].astype(np.int64)
            symbols[start : start + len(state)] = symbol
            state[:] = (
                self.frequencies[symbol] * (state >> self._slot_bits)
                + slot
                - self._first_slots[symbol]
            )
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            if offset + len(renorm_lanes) > len(words):
                raise ValueError("The block is damaged: its words end early")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if offset != len(words) or (states != _MIN_STATE).any():
            raise ValueError(
                "The block is damaged: it doesn't end in the initial state"
            )
        return symbols
