"""Importance resampling of documents towards a target collection.

Features are the single words of a text and the pairs of neighbouring words,
each dealt to one of a fixed number of buckets. A bucket gains where the target
collection uses it more than the documents do. A document's weight is the mean
gain of its features; with random noise that follows from seed and id alone,
the highest scores are a sample without replacement in which documents like the
target are likelier.

Tasks take a text's features as slices of its bytes. An open-addressed table in
numpy arrays interns them: an n-gram's 64-bit hash names its slot, its bytes are
compared with those of the slot's owner, and a slot holds the n-gram's bucket
and count. Checksums are thus computed once per distinct n-gram, and the slot
numbers of all occurrences gather counts or gains.

Null texts have no features and weight 0. Rows are scored one by one, also where
ids repeat or are null; equal scores and ids keep one fixed order within a run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from posttrends.llm.store import read, stored
from posttrends.llm.words import ALPHANUMERIC

BUCKETS = 10_000
SEED = 7
SHORTEST = 20   # words of a document that can be drawn
PERCENT = 25
GROUP = 1 << 21  # bytes of texts whose words are found together
BLOCK = 1 << 18  # words whose features are interned together


# The constants of the 64-bit xxHash function.
PRIMES = [np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579,
                                 2870177450012600261)]

# How a CRC-32 goes on after each value of its last byte.
CRC_STEPS = np.array([crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)])


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The xxHash of every slice of ``data``; ``eights`` holds the eight bytes
    from each position on. Slices of 32 bytes and more take the library's way."""
    p1, p2, p3, p4, p5 = PRIMES
    out, at, left = sizes.astype(np.uint64) + p5, starts.copy(), sizes.copy()
    for _ in range(3):
        i = np.flatnonzero(left >= 8)
        out[i] = _turned(out[i] ^ (_turned(eights[at[i]] * p2, 31) * p1), 27) * p1 + p4
        at[i] += 8
        left[i] -= 8
    i = np.flatnonzero(left >= 4)
    out[i] = _turned(out[i] ^ ((eights[at[i]] & np.uint64(0xFFFFFFFF)) * p1), 23) * p2 + p3
    at[i] += 4
    left[i] -= 4
    for _ in range(3):
        i = np.flatnonzero(left > 0)
        out[i] = _turned(out[i] ^ (data[at[i]] * p5), 11) * p1
        at[i] += 1
        left[i] -= 1
    out = (out ^ (out >> np.uint64(33))) * p2
    out = (out ^ (out >> np.uint64(29))) * p3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(sizes >= 32):
        out[i] = xxh64_intdigest(data[starts[i]:starts[i] + sizes[i]])
    return out


def checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice of ``data``, byte by byte for all slices at once."""
    out, i, at = np.full(len(starts), 0xFFFFFFFF), np.flatnonzero(sizes <= 64), 0
    while len(i := i[sizes[i] > at]):
        out[i] = CRC_STEPS[(out[i] ^ data[starts[i] + at]) & 0xFF] ^ (out[i] >> 8)
        at += 1
    out ^= 0xFFFFFFFF
    for i in np.flatnonzero(sizes > 64):
        out[i] = crc32(data[starts[i]:starts[i] + sizes[i]])
    return out


class Table:
    """Interns the n-grams ``data[start:end]``: ``slots`` holds the place of each
    occurrence, ``owners`` one occurrence for each place (-1 if it is free)."""

    def __init__(self, data: np.ndarray, eights: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.eights, self.starts, self.sizes = data, eights, starts, ends - starts
        self.keys = xxh64(data, eights, starts, self.sizes)
        places = 1 << (2 * len(starts)).bit_length()
        self.owners = np.full(places, -1)
        self.slots = (self.keys & np.uint64(places - 1)).astype(np.int64)
        waiting = np.arange(len(starts))
        while len(waiting):
            slots = self.slots[waiting]
            free = self.owners[slots] < 0
            self.owners[slots[free]] = waiting[free]
            waiting = waiting[~self._equal(waiting, self.owners[slots])]
            self.slots[waiting] = (self.slots[waiting] + 1) & (places - 1)

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the n-grams ``a`` have the same bytes as the n-grams ``b``."""
        equal = (self.keys[a] == self.keys[b]) & (self.sizes[a] == self.sizes[b])
        rest = np.flatnonzero(equal & (a != b))
        one, two, left = self.starts[a[rest]], self.starts[b[rest]], self.sizes[a[rest]]
        while len(rest):
            unused = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
            same = (self.eights[one] ^ self.eights[two]) << unused == 0
            equal[rest[~same]] = False
            more = same & (left > 8)
            rest, one, two, left = rest[more], one[more] + 8, two[more] + 8, left[more] - 8
        return equal

    def buckets(self, buckets: int) -> np.ndarray:
        """The bucket of the n-gram in each place."""
        out, used = np.zeros(len(self.owners), np.int64), np.flatnonzero(self.owners >= 0)
        owners = self.owners[used]
        out[used] = checksums(self.data, self.starts[owners], self.sizes[owners]) % buckets
        return out


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with one space after each, where each begins and
    ends, and the number of its text."""
    coded = [(text or "").encode().lower() for text in texts]
    data = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
    inside = ALPHANUMERIC[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    sizes = edges[1::2] - edges[::2]
    owner = np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), edges[::2], "right")
    starts = np.cumsum(sizes + 1) - sizes - 1
    spaced = np.full(int((sizes + 1).sum()), 0x20, np.uint8)
    spaced[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = data[inside]
    return spaced, starts, starts + sizes, owner


def features(texts: list[str | None]) -> Iterator[tuple[Table, np.ndarray]]:
    """All features of a batch of texts in blocks, each with the number of the
    text that every occurrence belongs to."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and size < GROUP:
            size, end = size + len(texts[end] or ""), end + 1
        data, starts, ends, owner = _words(texts[at:end])
        eights = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)).copy()
        for low in range(0, len(starts), BLOCK):
            one = np.arange(low, min(low + BLOCK, len(starts)))
            two = one[one + 1 < len(starts)]
            two = two[owner[two] == owner[two + 1]]
            yield (Table(data, eights, starts[np.concatenate([one, two])], np.concatenate([ends[one], ends[two + 1]])),
                   at + owner[np.concatenate([one, two])])
        at = end


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for table, _ in features(batch["text"].to_pylist()):
                counts = np.bincount(table.slots, minlength=len(table.owners))
                total += np.bincount(table.buckets(buckets), counts, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # one row for each bucket
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the
    target, rounded down; every bucket counts once more than it was seen."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """For each row of ``docs``: ``id``, ``n_words``, ``n_features`` and ``weight``."""
    gain = docs.sparkSession.sparkContext.broadcast(
        gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            total, number, pairs = (np.zeros(rows, np.int64) for _ in range(3))
            for table, owner in features(batch["text"].to_pylist()):
                found = gain.value[table.buckets(buckets)][table.slots]
                total += np.bincount(owner, found, rows).astype(np.int64)
                number += np.bincount(owner, minlength=rows)
            # A text of w words has w - 1 pairs.
            words = (number + 1) // 2
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(words), pa.array(number), pa.array(total // np.maximum(number, 1))],
                ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, shortest: int = SHORTEST, seed: int = SEED,
              **columns: str) -> DataFrame:
    """For each row of ``docs``: ``id``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which is null for documents that are not drawn.

    ``percent`` of the documents with ``shortest`` words or more are drawn. Ranks
    come from one count for each score and an order within each score, so no
    task sees all rows; the noise spreads even equal texts over thousands of scores.
    """
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((hashed.cast("bigint") + 0.5) / 4294967296)))
    scored = stored(weighted(docs, target, **columns).withColumn("score", F.col("weight") + noise)
                    .withColumn("open", F.col("n_words") >= shortest)
                    .withColumn("row", F.monotonically_increasing_id()), "weights")
    sizes = scored.where("open").groupBy("score").agg(F.count("*").alias("n"))
    drawn = scored.where("open").count() * percent // 100
    earlier = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("score", F.lit(True).alias("open"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("score", "open").orderBy(F.col("id").asc_nulls_last(), "row"))
    place = F.col("before") + within
    return (scored.join(before, ["score", "open"], "left")
            .select("id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank")))


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank in a sample
    of a quarter of the documents that follows it."""
    found = resampled(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
