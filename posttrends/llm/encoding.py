"""SentencePiece encoding and decoding by suffix-array matching.

For each batch of texts, the distinct words are concatenated and indexed by a
suffix array, every vocabulary piece finds its range of occurrences by binary
search, and the resulting edges, sorted by where they end, are relaxed: each
prefix of a word takes the one piece that can stand last in it. The ids equal
those of the ``sentencepiece`` library for models built from pair merges.

Null gives null, an empty text no ids. Characters outside the vocabulary
become byte pieces. U+2581, which stands for a space in pieces, decodes to a
space; all other texts decode to themselves.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.pieces import NONE, OTHER, START, Pieces, words_of
from posttrends.llm.store import read

MODEL = "piece_bpe_32k.model"
GROUP = 1_500_000     # bytes of texts, or piece ids, that are handled together
REMEMBERED = 500_000  # words whose ids are kept for later texts


def _eights(data: np.ndarray, extra: int) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number."""
    padded = np.concatenate([data, np.zeros(8 + extra, np.uint8)]).astype(np.uint64)
    total = np.zeros(len(data) + extra, np.uint64)
    for i in range(8):
        total = (total << np.uint64(8)) | padded[i:i + len(total)]
    return total


def suffix_array(eights: np.ndarray, count: int, depth: int) -> np.ndarray:
    """Positions ``0..count`` in the order of the ``depth`` bytes that follow,
    by doubling the length that ranks cover from eight on."""
    key, length = eights[:count], 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        del ranked
        if length >= depth or rank.max(initial=0) == count:
            return order.astype(np.int32)
        later = np.zeros(count, np.int64)
        later[:max(0, count - length)] = rank[length:]
        key, length = rank * (count + 1) + later, 2 * length


class Matcher:
    """Finds all occurrences of the usable pieces in a text."""

    def __init__(self, pieces: Pieces):
        self.ids = pieces.usable.astype(np.int32)
        texts = [pieces.texts[i] for i in self.ids]
        self.sizes = np.array([len(t) for t in texts], np.int32)
        self.depth = -(-self.sizes.max() // 8) * 8
        padded = np.frombuffer(b"".join(t.ljust(self.depth, b"\0") for t in texts), ">u8")
        self.keys = padded.reshape(len(texts), -1).astype(np.uint64)
        masks = np.frombuffer(b"".join((b"\xff" * len(t)).ljust(self.depth, b"\0") for t in texts), ">u8")
        self.masks = masks.reshape(self.keys.shape).astype(np.uint64)

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(start, index of the piece)`` of every occurrence."""
        eights = _eights(data, self.depth)
        order = suffix_array(eights, len(data), self.depth)
        low, high = self._bound(eights, order, False), self._bound(eights, order, True)
        counts = high - low
        first = np.cumsum(counts) - counts
        where = np.arange(counts.sum(), dtype=np.int32) - np.repeat((first - low).astype(np.int32), counts)
        return order[where], np.repeat(np.arange(len(self.ids), dtype=np.int32), counts)

    def _bound(self, eights: np.ndarray, order: np.ndarray, after: bool) -> np.ndarray:
        """For each piece the first suffix that is not smaller, or that is larger."""
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            start = order[np.minimum(middle, len(order) - 1)]
            before, same = np.zeros(len(low), bool), np.ones(len(low), bool)
            for i in range(self.keys.shape[1]):
                part = eights[start + 8 * i] & self.masks[:, i]
                before |= same & (part < self.keys[:, i])
                same &= part == self.keys[:, i]
            right = open_ & ((before | same) if after else before)
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low


def encode_words(pieces: Pieces, matcher: Matcher, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after the other, and where each word's begin.

    Every byte has several edges, so their arrays decide the memory; positions take 32 bits.
    """
    coded = [word.encode() for word in words]
    sizes = np.array([len(word) for word in coded], np.int32)
    data = np.frombuffer(b"".join(coded), np.uint8)
    ends = np.cumsum(sizes, dtype=np.int32)
    word_of = np.repeat(np.arange(len(words), dtype=np.int32), sizes)

    start, piece = matcher(data)
    stop, token = start + matcher.sizes[piece], matcher.ids[piece]
    inside = stop <= ends[word_of[start]]
    start, stop, token = start[inside], stop[inside], token[inside]
    del piece, inside
    # A character that is no piece by itself gets an edge of its own.
    leads = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
    widths = np.diff(leads, append=np.int32(len(data)))
    width_at = np.zeros(len(data), np.int32)
    width_at[leads] = widths
    known = np.zeros(len(data), bool)
    known[start[stop - start == width_at[start]]] = True
    rest = ~known[leads]
    start = np.concatenate([start, leads[rest]])
    stop = np.concatenate([stop, leads[rest] + widths[rest]])
    token = np.concatenate([token, np.full(rest.sum(), OTHER, np.int32)])

    # Every word has a border more than bytes, so borders are numbered apart.
    word = word_of[start]
    source, target = start + word, stop + word
    place = stop - (ends - sizes)[word]
    key = place.astype(np.int64)
    key *= len(data)
    key += stop
    key <<= 8
    key |= 255 - (stop - start)  # longest first for each end
    del start, stop, word
    order = np.argsort(key).astype(np.int32)
    del key
    source, target, token, place = source[order], target[order], token[order], place[order]
    del order
    groups = np.searchsorted(place, np.arange(1, (sizes.max() if len(sizes) else 0) + 2, dtype=np.int32))
    last = np.full(len(data) + len(words), NONE)
    back, total = np.zeros(len(last), np.int64), np.zeros(len(last), np.int64)
    last[ends - sizes + np.arange(len(words))] = START
    for low, high in zip(groups[:-1], groups[1:]):
        ending = target[low:high]
        at = low + np.flatnonzero(np.concatenate([[True], ending[1:] != ending[:-1]])) if high > low else np.zeros(0, int)
        stops = np.append(at[1:], high)
        while len(at):
            good = (last[source[at]] != NONE) & pieces.fits(last[source[at]], token[at])
            hit = at[good]
            last[target[hit]], back[target[hit]] = token[hit], source[hit]
            total[target[hit]] = total[source[hit]] + np.where(token[hit] == OTHER, target[hit] - source[hit], 1)
            at, stops = at[~good] + 1, stops[~good]
            at, stops = at[at < stops], stops[at < stops]

    node, owner = ends + np.arange(len(words)), np.arange(len(words))
    first = np.concatenate([[0], np.cumsum(total[node])])
    ids = np.zeros(first[-1], np.int32)
    while len(node):
        put = first[owner] + total[node] - 1
        one = last[node] >= 0
        ids[put[one]] = last[node[one]]
        for i in range(4):
            wide = ~one & (node - back[node] > i)
            ids[put[wide] - i] = pieces.byte_ids[data[node[wide] - owner[wide] - 1 - i]]
        node = back[node]
        owner, node = owner[last[node] != START], node[last[node] != START]
    return ids, first


class Encoder:
    """Encodes texts and remembers the words that it has seen, up to a bound."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.matcher = pieces, Matcher(pieces)
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)  # words are numbered as they appear
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: list[str | None]) -> list[np.ndarray | None]:
        if len(self.index) > REMEMBERED:
            self._forget()
        index, before = self.index, len(self.index)
        used = [np.fromiter(map(index.__getitem__, words_of(text or "")), np.int64) for text in texts]
        if len(index) > before:
            ids, first = encode_words(self.pieces, self.matcher, list(islice(index, before, None)))
            self.first = np.concatenate([self.first, self.first[-1] + first[1:]])
            self.ids = np.concatenate([self.ids, ids])
        return [None if text is None else self._joined(words) for text, words in zip(texts, used)]

    def _joined(self, words: np.ndarray) -> np.ndarray:
        begin = self.first[words]
        sizes = self.first[words + 1] - begin
        return self.ids[np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)]


def _groups(batches: Iterator[pa.Array], length: Callable[[pa.Array], pa.Array]) -> Iterator[pa.Array]:
    """Slices whose values have a total ``length`` of about ``GROUP``. Results leave
    slice by slice, so no task holds those of a whole batch."""
    for batch in batches:
        group = np.cumsum(length(batch).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // GROUP
        for start, end in pairwise([0, *np.flatnonzero(np.diff(group)) + 1, len(batch)]):
            yield batch.slice(start, end - start)


def encode_batches(pieces: Pieces, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    encoder = Encoder(pieces)
    for texts in _groups(batches, pc.binary_length):
        yield pa.array(encoder(texts.to_pylist()), pa.list_(pa.int32()))


def decode_batches(pieces: Pieces, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lists in _groups(batches, pc.list_value_length):
        # Slices of the flat ids; as Python numbers they would take ten times the memory.
        ids, borders = lists.values.to_numpy(), lists.offsets.to_numpy()
        yield pa.array([pieces.decode(ids[start:end]) if valid else None for valid, start, end in
                        zip(lists.is_valid().to_pylist(), borders[:-1], borders[1:])], pa.string())


def encoded(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with a column of the piece ids of each text."""
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(pieces.value, batches)

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decoded(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with a column of the text that each list of piece ids stands for."""
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from decode_batches(pieces.value, batches)

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    coded = encoded(read(spark, data_dir, "documents").select("doc_id", "text"), model_file)
    back = decoded(coded, model_file)
    return back.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                       F.col("decoded").eqNullSafe(F.translate("text", "▁", " ")).alias("exact"))
