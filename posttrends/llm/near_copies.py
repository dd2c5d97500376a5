"""Near-duplicate documents by similarity sketches, banding and exact checks.

Two documents are linked when the Jaccard similarity of their sets of word
runs (shingles) reaches a threshold. The steps:

1. One pass over the texts makes, for each document, a fingerprint of its
   shingle set and a sketch of ``BANDS * ROWS`` coordinates by fast similarity
   sketching: in each round every shingle throws one hashed value into one
   hashed bin, bins keep their smallest value, and later rounds fill only bins
   that are still empty; from round ``k`` on, round ``k + i`` sends all
   shingles to bin ``i``, so every coordinate is filled.
2. Documents with equal sets form one class; only classes are compared.
3. Classes that agree on all rows of a band share a bucket. A pair at
   similarity 0.8 shares none with a probability of 5e-6.
4. Within buckets, classes are first compared with one hub each, which joins
   large groups without comparing all their pairs; then whatever is still
   apart from its bucket's largest component is compared with all others.
   Pairs are skipped that two lower bounds on the number of shingles in one set
   only already rule out: the shingles found in no other class, and the cells in
   which the odd sketches of the two sets differ. Every other comparison
   intersects the full shingle sets.

Null texts and texts without words have an empty set and are linked with
nothing. Repeated rows have equal sets. Rows with a null id are kept; they
never lend their id to a component unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.components import components
from posttrends.llm.store import read, stored, without
from posttrends.llm.words import NOT_SPACE, WordHasher, mix, runs

BANDS, ROWS = 40, 6
STEP = 256  # documents that are sketched together
LONGS = 8   # 64-bit numbers in an odd sketch
EMPTY = np.uint64(2**64 - 1)


def shingles(hasher: WordHasher, text: str | None, n: int) -> np.ndarray:
    return np.unique(runs(hasher(text), n))


def sketch(sets: list[np.ndarray], k: int) -> np.ndarray:
    """The ``k`` coordinates of each non-empty set."""
    out = np.full((len(sets), k), EMPTY)
    open_rows = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets], np.int64)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for turn in range(2 * k):
        if not len(open_rows):
            break
        thrown = mix(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bins = (thrown >> np.uint64(40)).astype(np.int64) % k if turn < k else turn - k
        best = np.full(len(open_rows) * k, EMPTY)
        np.minimum.at(best, np.repeat(np.arange(len(open_rows)) * k, sizes) + bins,
                      (thrown & np.uint64(2**40 - 1)) | np.uint64(turn << 40))
        out[open_rows] = now = np.minimum(out[open_rows], best.reshape(-1, k))
        still = (now == EMPTY).any(axis=1)
        if not still.all():
            items, open_rows, sizes = items[np.repeat(still, sizes)], open_rows[still], sizes[still]
    return out


def fingerprints(sets: list[np.ndarray]) -> list[bytes]:
    """Sixteen bytes that equal sets, and in practice no others, share."""
    items = np.concatenate(sets)
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    halves = [np.add.reduceat(mix(items ^ np.uint64(seed)), first) for seed in (0x243F6A8885A308D3, 0x13198A2E03707344)]
    return [row.tobytes() for row in np.stack(halves, axis=1)]


def odd_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One bit for each of ``64 * LONGS`` hashed cells: whether an odd number of
    the set's items fall into it. Two sets differ in at least as many items as
    their sketches differ in bits."""
    cells = 64 * LONGS
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell = (mix(np.concatenate(sets) ^ np.uint64(0xA4093822299F31D0)) % np.uint64(cells)).astype(np.int64)
    odd = np.bincount(owner * cells + cell, minlength=len(sets) * cells) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(sets), cells), axis=1).view(np.int64)


def _sketched(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_SPACE)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                sets = [shingles(hasher, text, n) for text in part["text"].to_pylist()]
                full = [i for i, s in enumerate(sets) if len(s)]
                prints, bands = [None] * len(sets), [None] * len(sets)
                if full:
                    rows = sketch([sets[i] for i in full], BANDS * ROWS).reshape(len(full), BANDS, ROWS)
                    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
                    for r in range(ROWS):
                        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + rows[:, :, r])
                    for i, name, key in zip(full, fingerprints([sets[i] for i in full]), keys.view(np.int64)):
                        prints[i], bands[i] = name, key
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["mark"], pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["id", "mark", "size", "set", "bands"])
    return run


def _full_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_SPACE)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                sets = [shingles(hasher, text, n) for text in batch.slice(at, STEP)["text"].to_pylist()]
                if sets := [s for s in sets if len(s)]:
                    odd = pa.StructArray.from_arrays(
                        [pa.array(column) for column in odd_sketches(sets).T.copy()], [f"o{i}" for i in range(LONGS)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(fingerprints(sets), pa.binary()),
                         pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), odd], ["set", "items", "odd"])
    return run


def _member_sets(docs: DataFrame, heads: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """``(set, items, odd, own)`` of the classes in shared buckets: their odd
    sketches and the number of shingles that no other of these classes has."""
    odd = ", ".join(f"o{i}: bigint" for i in range(LONGS))
    used = members.select("set").distinct()
    ids = heads.join(used, "set").select(F.col("id").alias("head")).distinct()
    sets = stored(docs.join(ids, F.col("id").eqNullSafe(F.col("head")), "left_semi").select("text")
                  .mapInArrow(_full_sets(n), f"set binary, items array<bigint>, odd struct<{odd}>")
                  .join(used, "set", "left_semi").groupBy("set")
                  .agg(F.first("items").alias("items"), F.first("odd").alias("odd")), "sets")
    own = (sets.select("set", F.explode("items").alias("item")).groupBy("item")
           .agg(F.count("*").alias("n"), F.min("set").alias("set")).where("n = 1")
           .groupBy("set").agg(F.count("*").alias("own")))
    return stored(sets.join(own, "set", "left")
                  .select("set", "items", "odd", F.coalesce("own", F.lit(0)).alias("own")), "sets")


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two classes can be similar enough at all: their own shingles
    belong to the union only, and the smaller rest bounds the intersection. The
    bits in which the odd sketches differ bound the shingles outside of it."""
    rest_a, rest_b = F.col(f"{a}.size") - F.col(f"{a}.own"), F.col(f"{b}.size") - F.col(f"{b}.own")
    apart = sum(F.bit_count(F.col(f"{a}.odd.o{i}").bitwiseXOR(F.col(f"{b}.odd.o{i}"))) for i in range(LONGS))
    return ((100 * F.least(rest_a, rest_b)
             >= percent * (F.col(f"{a}.own") + F.col(f"{b}.own") + F.greatest(rest_a, rest_b)))
            & ((100 + percent) * apart <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes whose full sets are similar enough."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = F.size(F.array_intersect("x", "y"))
    return stored(
        pairs.join(sets.select(F.col("set").alias("a"), F.col("items").alias("x")), "a")
        .join(sets.select(F.col("set").alias("b"), F.col("items").alias("y")), "b")
        .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"), "similar")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                percent: int = 80) -> DataFrame:
    """For each row of ``docs``: ``id``, ``size`` (number of distinct runs of
    ``n`` words), ``component`` (smallest id that links lead to) and ``kept``
    (whether the row's id is that one)."""
    return _grouped(docs, id_col, text_col, n, percent).drop("mark")


def _grouped(docs: DataFrame, id_col: str, text_col: str, n: int = 5, percent: int = 80) -> DataFrame:
    """The same with ``mark``, a hash of the text."""
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    rows = stored(docs.mapInArrow(_sketched(n), f"id {kind}, mark bigint, size bigint, set binary, bands array<bigint>"), "sketches")
    heads = stored(rows.where("set is not null").groupBy("set").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("bands").alias("bands")), "classes")
    spread = heads.select(F.explode("bands").alias("bucket"), "set", "copies", "size")
    shared = spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(spread.join(shared, "bucket"), "buckets")

    sets = _member_sets(docs, heads, members, n)
    members = stored(members.join(sets.select("set", "own", "odd"), "set"), "buckets")

    links, roots = None, members.select(F.col("set").alias("node"), F.col("set").alias("root")).distinct()
    for order in (F.col("copies"), F.xxhash64("set", "bucket")):
        here = members.join(roots, F.col("set") == F.col("node"))
        hubs = here.groupBy("bucket").agg(F.max(F.struct(order.alias("by"), "set", "root", "size", "own", "odd")).alias("hub"))
        pairs = (here.alias("one").join(hubs, "bucket").where((F.col("root") != F.col("hub.root")) & _possible("one", "hub", percent))
                 .select(F.col("one.set").alias("a"), F.col("hub.set").alias("b")))
        links, roots = _joined(links, _linked(pairs, sets, percent), members)
    here = stored(members.join(roots, F.col("set") == F.col("node")).select("bucket", "set", "size", "own", "odd", "root"), "members")
    main = (here.groupBy("bucket", "root").agg(F.count("*").alias("n"))
            .groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main")))
    apart = stored(here.join(main, "bucket").where("root != main").drop("main"), "apart")
    pairs = (apart.alias("one").join(here.alias("two"), "bucket")
             .where((F.col("one.root") != F.col("two.root")) & _possible("one", "two", percent))
             .select(F.col("one.set").alias("a"), F.col("two.set").alias("b")))
    links, roots = _joined(links, _linked(pairs, sets, percent), members)

    grouped = heads.select("set", "id").join(roots, F.col("set") == F.col("node"))
    least = grouped.groupBy("root").agg(F.min("id").alias("least"))
    named = stored(grouped.join(least, "root").select("set", "least"), "named")
    named = heads.select("set", "id").join(named, "set", "left").select("set", F.coalesce("least", "id").alias("least"))
    component = F.coalesce("least", "id")
    return rows.join(named, "set", "left").select(
        "id", "mark", "size", component.alias("component"), F.col("id").eqNullSafe(component).alias("kept"))


def _joined(links: DataFrame | None, more: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    links = more if links is None else links.union(more)
    found = components(links)
    alone = members.select(F.col("set").alias("node")).distinct().join(found, "node", "left_anti")
    return links, found.union(alone.select("node", F.col("node").alias("root")))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on runs of four words: the size
    of each document's set, its group's smallest id, and whether it is kept."""
    found = near_copies(read(spark, data_dir, "documents"), n=4)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                        F.col("component").alias("component_id"), "kept")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without documents whose group has a smaller id. Each row
    is judged by its own text, also where ids repeat or are null."""
    return without(docs, _grouped(docs, id_col, text_col).where("not kept"), id_col, text_col)
