"""Vectorised 64-bit sequence hashes: any slice of a hashed sequence is hashed in constant time."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class SequenceHash:
    """Prefix sums of symbol * base^position, from which each slice gets a position-free hash."""

    def __init__(self, symbols: np.ndarray):
        global _powers, _inverses
        size = len(symbols)
        if len(_powers) < size + 1:
            room = 2 * size + 1
            _powers, _inverses = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(room, factor, np.uint64), dtype=np.uint64)])
                for factor in (_BASE, pow(_BASE, -1, 2**64))
            )
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(symbols * _powers[:size], out=self.sums[1:])

    def slices(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of symbols[start : start + length]."""
        total = (self.sums[starts + lengths] - self.sums[starts]) * _inverses[starts]
        return mix(total + np.asarray(lengths).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hashes of every run of `length` consecutive symbols, by start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * _inverses[:count] + np.uint64(length))
