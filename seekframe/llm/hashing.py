"""Word, shingle and MinHash values of a text, computed with numpy over its bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
_powers = np.ones((2, 1), dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """Row 0: BASE**i mod 2**64 for i < n, at least; row 1: their inverses."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, 1 << max(16, n.bit_length())), dtype=np.uint64)
        steps[:, 1:] = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit value per word, in text order; words are separated by ASCII white space."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not raw.size:
        return np.zeros(0, dtype=np.uint64)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.flatnonzero(np.diff(gap.view(np.int8), prepend=1, append=1))
    starts, ends = edge[::2], edge[1::2]
    power, inverse = powers(raw.size + 1)
    sums = np.zeros(raw.size + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: raw.size], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def runs(values: np.ndarray, k: int) -> np.ndarray:
    """A value for every ``k`` consecutive values; fewer than ``k`` make a single run."""
    if not values.size:
        return values
    k = min(k, values.size)
    total, m = values, 1  # runs of m values, doubled and prolonged by one until m is k
    for bit in bin(k)[3:]:
        total = total[:-m] * np.uint64(pow(BASE, m, 1 << 64)) + total[m:]
        m *= 2
        if bit == "1":
            total = total[:-1] * np.uint64(BASE) + values[m:]
            m += 1
    return mixed(total + np.uint64(k))


def shingles(text: str, k: int) -> np.ndarray:
    """The text's distinct runs of ``k`` words, sorted."""
    return np.unique(runs(word_hashes(text), k))


class MinHash:
    """The least value of a set under each of ``n`` random orders."""

    def __init__(self, n: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 1 << 31, n, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self.offsets = draw.integers(0, 1 << 32, n, dtype=np.uint32)[:, None]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        least = np.full(self.factors.shape[0], 0xFFFFFFFF, dtype=np.uint32)
        high = (values >> np.uint64(32)).astype(np.uint32)
        for i in range(0, high.size, 2048):
            np.minimum(least, (high[i : i + 2048] * self.factors + self.offsets).min(axis=1), out=least)
        return least
