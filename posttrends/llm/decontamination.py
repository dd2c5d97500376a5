"""Benchmark passages in training documents, by a positional inverted index.

One pass over the texts stores postings ``(term, row, position)`` of the terms
that benchmark items use. A posting is left out only where it cannot be part
of a match: when no window of the required length around it holds enough
benchmark terms. A Bloom filter of fixed size carries the benchmark vocabulary
to the tasks; its false positives cost space, never a match.

A benchmark item is cut into windows of consecutive words. For each window the
lists are intersected from its rarest term on: that term's postings, adjusted
by its offset, give candidate starts, and the other terms' postings, adjusted
by theirs, must agree. A text's postings lie in stretches of ``STRETCH`` words,
so a start is compared with those near it only. With ``slack`` above 0 each of them may stand up to that
many words off, which returns proximity matches.

Null texts and texts without words have no windows. Each row of ``docs`` is
searched by itself, also where ids repeat or are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posttrends.llm.store import read, stored, without
from posttrends.llm.words import ALPHANUMERIC, WordHasher, mix

STRETCH = 64  # words, or more where windows are longer
FILTER_BITS = 1 << 23  # a megabyte, whatever the size of the benchmark


def _slots(terms: np.ndarray) -> list[np.ndarray]:
    return [(mix(terms + np.uint64(i)) % np.uint64(FILTER_BITS)).astype(np.int64) for i in (1, 2, 3)]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(ALPHANUMERIC)
    for batch in batches:
        terms = [hasher(text).view(np.int64) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(terms, pa.list_(pa.int64()))], ["item", "terms"])


def _filter(terms: DataFrame) -> np.ndarray:
    """Bits of all benchmark terms, merged from at most eight tasks."""
    def slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(FILTER_BITS, bool)
        for frame in frames:
            for slot in _slots(frame["term"].to_numpy().astype(np.int64).view(np.uint64)):
                bits[slot] = True
        yield pd.DataFrame({"bits": [np.packbits(bits).tobytes()]})

    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in terms.coalesce(8).mapInPandas(slots, "bits binary").collect():
        out |= np.frombuffer(row["bits"], np.uint8)
    return out


def _stretches(at: np.ndarray, stretch: int, n: int, slack: int) -> tuple[np.ndarray, ...]:
    """Numbers of the stretches in which a match may start, and for each the
    first and the number of the postings that such a match may use."""
    ends = np.concatenate([at - n - slack, at + slack]) // stretch
    ends = np.unique(ends[ends >= 0])
    first = np.searchsorted(at, ends * stretch - slack)
    return ends, first, np.searchsorted(at, (ends + 1) * stretch + n + slack) - first


def _postings(known, shortest: int, slack: int, stretch: int, n: int):
    """Per text its number of words and the postings that may take part in a match."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = WordHasher(ALPHANUMERIC), np.unpackbits(np.frombuffer(known.value, np.uint8)).astype(bool)
        for batch in batches:
            counts, terms, places, near = [], [], [], []
            for text in batch["text"].to_pylist():
                words = hasher(text)
                held = np.logical_and.reduce([bits[slot] for slot in _slots(words)])
                at = np.flatnonzero(_near_enough(held, shortest, slack) & held)
                counts.append(len(words))
                terms.append(words[at].view(np.int64))
                places.append(at.astype(np.int32))
                near.append([x.astype(np.int32) for x in _stretches(at, stretch, n, slack)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["mark"], pa.array(counts, pa.int64()), pa.array(terms, pa.list_(pa.int64())),
                 *[pa.array(x, pa.list_(pa.int32())) for x in (places, *zip(*near))]],
                ["id", "mark", "n_words", "terms", "places", "stretch", "first", "size"])
    return run


def _near_enough(held: np.ndarray, shortest: int, slack: int) -> np.ndarray:
    """Positions inside some stretch of ``shortest + 2 * slack`` words that
    holds at least ``shortest`` benchmark terms; the text may end earlier."""
    width = shortest + 2 * slack
    padded = np.concatenate([np.zeros(width - 1, np.int64), held, np.zeros(width - 1, np.int64)])
    total = np.concatenate([[0], np.cumsum(padded)])
    full = np.concatenate([[0], np.cumsum(total[width:] - total[:-width] >= shortest)])
    return full[width:] > full[:-width]


def find_passages(docs: DataFrame, items: DataFrame, n: int = 10, slack: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  ) -> tuple[DataFrame, DataFrame]:
    """Occurrences of every window of ``n`` item words (of the whole item where
    it is shorter) in ``docs``.

    Returns the indexed rows, ``(row, id, mark, n_words)`` with a hash of
    the text, and the matches, ``(row, item, start, length)`` with ``start`` counted in words from 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    item_kind, kind = items.schema["id"].dataType.simpleString(), docs.schema["id"].dataType.simpleString()
    items = stored(items.mapInArrow(_item_terms, f"item {item_kind}, terms array<bigint>").where("size(terms) > 0"), "items")
    length = F.least(F.lit(n), F.size("terms"))
    windows = stored(items.select("item", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(0), F.size("terms") - length), lambda i: F.slice("terms", i + 1, length))).alias("terms"))
        .groupBy("terms", "length").agg(F.collect_set("item").alias("items"))
        .withColumn("window", F.xxhash64("terms")), "windows")
    shortest = windows.agg(F.min("length")).first()[0] or n

    stretch = max(STRETCH, n + 2 * slack)
    known = spark.sparkContext.broadcast(
        _filter(items.select(F.explode("terms").alias("term")).distinct()).tobytes())
    rows = stored(docs.mapInArrow(_postings(known, shortest, slack, stretch, n),
                                  f"id {kind}, mark bigint, n_words bigint, terms array<bigint>, places array<int>, "
                                  "stretch array<int>, first array<int>, size array<int>")
                  .withColumn("row", F.monotonically_increasing_id()), "index")
    postings = (rows.where("size(terms) > 0")
                .select("row", F.explode(F.arrays_zip("terms", "places")).alias("p"))
                .select("row", F.col("p.terms").alias("term"), F.col("p.places").alias("at")))
    often = postings.groupBy("term").agg(F.count("*").alias("df"))

    terms = windows.select("window", "length", F.posexplode("terms").alias("offset", "term"))
    rarest = (terms.join(often, "term", "left").groupBy("window", "length")
              .agg(F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "offset", "term")).alias("key"))
              .select("window", "length", "key.offset", "key.term"))
    starts = (postings.join(rarest, "term").select("row", "window", "length", (F.col("at") - F.col("offset")).alias("start"))
              .where("start >= 0"))
    # All other lists are checked within the stretch, whose postings lie together.
    held = (rows.select("row", "terms", "places", F.explode(F.arrays_zip("stretch", "first", "size")).alias("s"))
            .select("row", "s.stretch", F.arrays_zip(*[F.slice(x, F.col("s.first") + 1, F.col("s.size")).alias(x)
                                                       for x in ("terms", "places")]).alias("held")))
    found = (starts.withColumn("stretch", F.floor(F.col("start") / stretch).cast("int"))
             .join(windows.select("window", "items", "terms"), "window").join(held, ["row", "stretch"]))
    near = F.filter("held", lambda p: p["places"].between(
        F.col("start") - slack, F.col("start") + F.col("length") + slack - 1))
    agrees = F.forall(F.sequence(F.lit(0), F.col("length") - 1), lambda i: F.exists("near", lambda p: (
        p["terms"] == F.get("terms", i)) & (F.abs(p["places"] - F.col("start") - i) <= slack)))
    matches = (found.withColumn("near", near).where(agrees)
               .select("row", F.explode("items").alias("item"), "start", "length"))
    return rows.select("row", "id", "mark", "n_words"), stored(matches, "matches")


def contamination(docs: DataFrame, items: DataFrame, n: int = 10, **columns: str) -> DataFrame:
    """For each row of ``docs``: ``id``, ``n_words``, ``n_hit`` (words inside
    benchmark passages) and ``items`` (sorted ids, as text, of the items that
    occur in it)."""
    rows, matches = find_passages(docs, items, n, **columns)
    spans = matches.select("row", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = spans.withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    names = (matches.select("row", F.col("item").cast("string").alias("item")).distinct()
             .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (rows.join(hits.join(names, "row", "left"), "row", "left")
            .select("id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of a
    benchmark item, and which items."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, n: int = 10, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without documents that hold a benchmark passage. Each row
    is judged by its own text, also where ids repeat or are null."""
    rows, matches = find_passages(docs, items, n, id_col=id_col, text_col=text_col)
    return without(docs, rows.join(matches, "row", "left_semi"), id_col, text_col)
