"""Words of a text as 64-bit numbers, computed on its UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes that belong to words. Letters A-Z are lower-cased first.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of texts; ``inside`` marks the bytes that words hold."""

    def __init__(self, inside: np.ndarray):
        self.inside = inside
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.powers = np.ones(1, np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        """One number per word, in order; empty for null and for no words."""
        parts = [self._hash(part) for part in self._slices((text or "").encode().lower())]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)

    def _slices(self, data: bytes) -> Iterator[np.ndarray]:
        """Pieces of about a megabyte that end between words."""
        data, at = np.frombuffer(data, np.uint8), 0
        while at < len(data):
            end = at + SLICE
            while end < len(data) and self.inside[data[end]]:
                end += 1
            yield data[at:end]
            at = end

    def _hash(self, data: np.ndarray) -> np.ndarray:
        inside = self.inside[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        sizes = edges[1::2] - edges[::2]
        if not len(sizes):
            return np.zeros(0, np.uint64)
        if sizes.max() > len(self.powers):
            self.powers = np.cumprod(np.full(2 * sizes.max(), 0x9E3779B97F4A7C55, np.uint64))
        first = np.cumsum(sizes) - sizes
        place = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
        return mix(np.add.reduceat(self.codes[data[inside]] * self.powers[place], first))


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """A number for each run of ``n`` consecutive words; with fewer words, but
    not none, one number for the whole sequence."""
    n = min(n, len(words))
    if not n:
        return words
    count = len(words) - n + 1
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i:i + count]
    return mix(total)
