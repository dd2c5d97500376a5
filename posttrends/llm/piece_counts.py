"""Token counts of texts by dynamic programming over a trie of their words.

The distinct words of a batch, sorted, form a trie: words with a common prefix
are neighbours. Going down the trie, each node takes the one piece that can
stand last in its prefix and adds one to the count of the node where that piece
begins, so a shared prefix is solved once. The counts at the words' ends, added
up for each text, equal the number of ids that encoding gives.

Null texts have a null count, empty texts 0.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.pieces import FILTER_BITS, NONE, OTHER, START, Pieces, words_of
from posttrends.llm.store import read

MODEL = "piece_bpe_32k.model"
BASE = np.uint64(0x9E3779B97F4A7C55)
GROUP = 4_000_000       # characters of texts whose words share a trie
REMEMBERED = 1_000_000  # words whose counts are kept for later texts


class WordCounter:
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        texts = [pieces.texts[i] for i in pieces.usable]
        self.lengths = sorted({len(t) for t in texts}, reverse=True)
        keys = np.array([self._key(t) for t in texts], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], pieces.usable[order]
        self.maybe = np.zeros(FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(42)] = True
        self.powers = [np.uint64(pow(int(BASE), n, 2**64)) for n in range(max(self.lengths) + 1)]
        self.seen: dict[str, int] = {}

    @staticmethod
    def _key(text: bytes) -> int:
        total = 0
        for b in text:
            total = (total * int(BASE) + b + 1) % 2**64
        return total

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), NONE)
        at = np.flatnonzero(self.maybe[keys >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        same = self.keys[place] == keys[at]
        found[at[same]] = self.ids[place[same]]
        return found

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of ids of each word; ``words`` are sorted and distinct."""
        sizes = np.array([len(word) for word in words])
        data = np.frombuffer(b"".join(words) + b" ", np.uint8)
        begin = np.cumsum(sizes) - sizes
        border = begin + np.arange(len(words))  # a word has one border more than bytes
        last = np.full(len(data) + len(words), NONE)
        count, hashed = np.zeros(len(last), np.int64), np.zeros(len(last), np.uint64)
        last[border] = START
        active, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        char = np.zeros(len(words), np.int64)  # depth at which the current character begins
        for depth in range(1, (sizes.max() if len(words) else 0) + 1):
            longer = sizes[active] >= depth
            active, node = active[longer], node[longer]
            byte = data[begin[active] + depth - 1]
            fresh = np.concatenate([[True], (node[1:] != node[:-1]) | (byte[1:] != byte[:-1])])
            node = np.cumsum(fresh) - 1
            char[active[byte & 0xC0 != 0x80]] = depth - 1
            here = border[active] + depth
            hashed[here] = hashed[here - 1] * BASE + byte + np.uint64(1)

            leads = active[fresh]
            end = border[leads] + depth
            token, total = np.full(len(leads), NONE), np.zeros(len(leads), np.int64)
            following = data[begin[leads] + depth]
            whole = np.flatnonzero((sizes[leads] == depth) | (following & 0xC0 != 0x80))
            left = whole
            for length in self.lengths:
                if length > depth or not len(left):
                    continue
                source = end[left] - length
                piece = self._find(hashed[end[left]] - hashed[source] * self.powers[length])
                good = (piece != NONE) & (last[source] != NONE)
                good[good] = self.pieces.fits(last[source[good]], piece[good])
                token[left[good]], total[left[good]] = piece[good], count[source[good]] + 1
                left = left[~good]
            width = depth - char[leads[left]]  # a character outside the vocabulary: one id for each byte
            token[left], total[left] = OTHER, count[end[left] - width] + width
            last[here], count[here] = token[node], total[node]
        return count[border + sizes]

    def __call__(self, texts: list[str | None]) -> list[int | None]:
        out, at = [], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and size < GROUP:
                size, end = size + len(texts[end] or ""), end + 1
            if len(self.seen) > REMEMBERED:
                self.seen = {}
            parts = [words_of(text or "") for text in texts[at:end]]
            new = sorted({word.encode() for part in parts for word in part if word not in self.seen})
            self.seen.update(zip((word.decode() for word in new), self.count(new).tolist()))
            out += [None if text is None else sum(map(self.seen.__getitem__, part)) for text, part in zip(texts[at:end], parts)]
            at = end
        return out


def counted(docs: DataFrame, model_file: str, text_col: str = "text", count_col: str = "n_pieces") -> DataFrame:
    """``docs`` with a column of the number of piece ids of each text."""
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = WordCounter(pieces.value)
        for batch in batches:
            yield pa.array(counter(batch.to_pylist()), pa.int64())

    return docs.withColumn(count_col, count(F.col(text_col)))


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return counted(read(spark, data_dir, "documents").select("doc_id", "text"), model_file).drop("text")
