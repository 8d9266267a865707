"""Words and word n-grams of whole texts as 64-bit codes, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13; A to Z count as lower
case. Equal words have equal codes in every process, and different words share a code with a
probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_SEGMENT = 1 << 20
# Bytes of text that are worked on together.
BATCH_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, as many as were needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


def word_codes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in order, and how many belong to each text."""
    data = np.frombuffer((b" " + b" ".join(texts) + b" ").lower(), dtype=np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    codes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + _SEGMENT, side="right")))
        part = data[begin:ends[to - 1]]
        up, down = _powers.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        first, last = starts[at:to] - begin, ends[at:to] - begin
        codes[at:to] = (sums[last] - sums[first]) * down[first]
        at = to
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return mix(codes), np.diff(np.searchsorted(starts, edges + 1))


def ngram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of the n-grams that start at each word; the last n - 1 words start none."""
    grams = codes[:max(0, len(codes) - n + 1)]
    for i in range(1, n):
        grams = mix(grams * np.uint64(_BASE) + codes[i:len(codes) - n + 1 + i])
    return grams


def in_batches(texts: Sequence[bytes | None], most: int = BATCH_BYTES) -> Iterator[slice]:
    """Ranges of texts of about ``most`` bytes each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
