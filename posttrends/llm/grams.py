"""Byte n-grams of texts as numbers, their counts, and folds of documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def grams(text: str | None, n: int) -> np.ndarray:
    """Every run of ``n`` bytes of the lower-cased text, with a space before
    and after it, as one big-endian number; ``n`` is 7 at most."""
    data = np.frombuffer(f" {text or ''} ".lower().encode(), np.uint8)
    total = np.zeros(max(0, len(data) - n + 1), np.int64)
    for i in range(n if len(total) else 0):
        total = (total << 8) | data[i:i + len(total)]
    return total


class Counter:
    """Counts numbers in one or more columns; memory follows the distinct ones."""

    def __init__(self, columns: int):
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros((0, columns), np.int64)
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(columns)]
        self.size = 0

    def add(self, keys: np.ndarray, column: int) -> None:
        self.waiting[column].append(keys)
        self.size += len(keys)
        if self.size > 4_000_000:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        parts, counts = [self.keys], [self.counts]
        for column, waiting in enumerate(self.waiting):
            keys, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            parts.append(keys)
            counts.append(np.eye(len(self.waiting), dtype=np.int64)[column] * n[:, None])
            waiting.clear()
        self.keys, where = np.unique(np.concatenate(parts), return_inverse=True)
        self.counts = np.zeros((len(self.keys), len(self.waiting)), np.int64)
        np.add.at(self.counts, where, np.concatenate(counts))
        self.size = 0
        return self.keys, self.counts


def fold(id_col: str) -> Column:
    """A number from 0 to 4 that depends on the id's text only; null counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5
