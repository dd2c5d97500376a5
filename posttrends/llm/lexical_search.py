"""Ranked lexical search with per-term geometric blocking.

Every query gets its best documents by a term-weighting score in whole numbers:
rare terms weigh more, repeats within a document count less and less, and long
documents are held back.

One pass over the texts stores, for each document, its length and how often it
holds the terms that queries ask for. Tasks then read these vectors a few
thousand at a time and look at posting lists, the most promising term first. A
list's documents are clustered by similarity, and each cluster keeps the largest
value of every coordinate among its documents. The summed maxima of a query's
terms bound the score of the whole cluster: it is skipped only where this bound
lies below the worst of the best documents found so far. So the result is exact.

Queries are taken in groups of bounded vocabulary, each searched in all rows.
Null texts and texts without terms are never found and do not count as
documents; queries without terms find nothing. Each row is ranked by itself,
also where ids repeat; of equal scores the smaller id comes first, null last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posttrends.llm.store import read, stored
from posttrends.llm.words import ALPHANUMERIC, WordHasher

VOCABULARY = 20_000  # terms of a group of queries; a single longer query makes a group of its own
CLUSTER = 64   # documents of a cluster, on average
DIMENSIONS = 16
SATURATION = 8  # tenths of a document's length factor that hold a repeated term back
LENGTH = 90     # percent of the length factor that follows a document's length


def _vectors(terms):
    """Per text its number of words, and the places in ``terms`` of those it
    holds with their numbers of occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(ALPHANUMERIC), terms.value
        for batch in batches:
            sizes, places, times = [], [], []
            for text in batch["text"].to_pylist():
                words = hasher(text)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                found, n = np.unique(at[known[at] == words], return_counts=True)
                sizes.append(len(words))
                places.append(found.astype(np.int32))
                times.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int32()))], ["id", "n", "terms", "times"])
    return run


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers ``first[i] .. first[i] + sizes[i] - 1``, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class Postings:
    """The posting lists of some documents. ``values`` holds what each term adds
    to a document's score."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, vocabulary: int):
        self.sizes, self.terms, self.values = sizes, terms, values
        self.first = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.lists = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.largest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.largest, terms, values)
        self.clusters: dict[int, tuple[np.ndarray, ...]] = {}
        self._directions = None

    def directions(self) -> np.ndarray:
        """Documents as unit vectors in few dimensions; similar ones lie close."""
        if self._directions is None:
            signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (len(self.largest), DIMENSIONS))
            total = np.zeros((len(self.sizes), DIMENSIONS), np.float32)
            full = np.flatnonzero(self.sizes)
            for d in range(DIMENSIONS if len(full) else 0):
                total[full, d] = np.add.reduceat(signs[self.terms, d] * self.values, self.first[full])
            self._directions = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1)
        return self._directions

    def clustered(self, term: int) -> tuple[np.ndarray, ...]:
        """A term's documents in clusters: the documents, where each cluster
        begins, and the largest value of every term in each cluster, as a list
        of ``(cluster, term, value)`` in columns."""
        if term not in self.clusters:
            docs = self.docs[self.lists[term]:self.lists[term + 1]]
            near = self.directions()[docs]
            group = np.argmax(near @ near[::CLUSTER].T, axis=1)
            order = np.argsort(group, kind="stable")
            docs, group = docs[order], group[order]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            entries = _ranges(self.first[docs], self.sizes[docs])
            cluster = np.repeat(np.repeat(np.arange(len(starts)), np.diff(starts, append=len(docs))), self.sizes[docs])
            terms = self.terms[entries]
            held = np.bincount(terms, minlength=len(self.largest)) > 0
            used, column = np.flatnonzero(held), np.cumsum(held) - 1
            summary = np.zeros((len(starts), len(used)), np.int64)
            np.maximum.at(summary.reshape(-1), cluster * len(used) + column[terms], self.values[entries])
            self.clusters[term] = docs, starts, used, summary
        return self.clusters[term]

    def promising(self, term: int, asked: np.ndarray, least: int) -> np.ndarray:
        """The documents with ``term`` but for clusters that cannot reach ``least``
        with the terms ``asked``."""
        size = self.lists[term + 1] - self.lists[term]
        if size <= 2 * CLUSTER or least <= 1:
            return self.docs[self.lists[term]:self.lists[term + 1]]
        docs, starts, used, summary = self.clustered(term)
        at = np.minimum(np.searchsorted(used, asked), len(used) - 1)
        bound = summary[:, at[used[at] == asked]].sum(axis=1)
        return docs[np.repeat(bound >= least, np.diff(starts, append=len(docs)))]

    def best(self, asked: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more for the terms ``asked``, with their
        scores: the ``k`` best and all that equal the last of these."""
        asked = asked[np.argsort(-self.largest[asked], kind="stable")]
        rest = np.cumsum(self.largest[asked][::-1])[::-1]  # bound for documents with none of the terms before
        wanted = np.zeros(len(self.largest), np.int64)
        wanted[asked] = 1
        seen = np.zeros(len(self.sizes), bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for i, term in enumerate(asked):
            if rest[i] < least:
                break
            new = self.promising(term, asked[i:], least)
            new = new[~seen[new]]
            seen[self.docs[self.lists[term]:self.lists[term + 1]]] = True
            if len(new):
                entries = _ranges(self.first[new], self.sizes[new])
                first = np.cumsum(self.sizes[new]) - self.sizes[new]
                found = np.add.reduceat(wanted[self.terms[entries]] * self.values[entries], first)
                docs, scores = np.concatenate([docs, new[found >= least]]), np.concatenate([scores, found[found >= least]])
                if len(scores) > k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
                    docs, scores = docs[scores >= least], scores[scores >= least]
        return docs, scores


def _searcher(model, k: int):
    """The best documents of each batch for every query; what a task has found
    raises the bar for its later batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, all_docs, all_terms = model.value
        kept = [np.zeros(0, np.int64) for _ in queries]
        for batch in batches:
            lists, times = batch["terms"], batch["times"].flatten().to_numpy().astype(np.int64)
            sizes, terms = np.diff(lists.offsets.to_numpy()).astype(np.int64), lists.flatten().to_numpy()
            factor = 100 - LENGTH + LENGTH * batch["n"].to_numpy() * all_docs // max(all_terms, 1)
            values = weights[terms] * (1_000_000_000 * times // (1000 * times + SATURATION * np.repeat(factor, sizes)))
            # The view replaces the type object that came with the broadcast; numpy's fast path needs its own.
            postings = Postings(sizes, terms, values.view(np.int64), len(weights))
            rows, owners, totals = [], [], []
            for number, asked in enumerate(queries):
                least = int(kept[number].min()) if len(kept[number]) == k else 1
                docs, scores = postings.best(asked, k, least)
                kept[number] = np.sort(np.concatenate([kept[number], scores]))[-k:]
                rows.append(docs)
                owners.append(np.full(len(docs), number))
                totals.append(scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(owners)), batch["id"].take(pa.array(np.concatenate(rows))),
                 pa.array(np.concatenate(totals))], ["query", "id", "score"])
    return run


def _search_group(docs: DataFrame, queries: list[np.ndarray], k: int) -> DataFrame:
    """``(query, id, score)`` of the ``k`` best rows of ``docs`` (``id``, ``text``) for
    each list of terms, and of some that are not among them."""
    context = docs.sparkSession.sparkContext
    known = np.unique(np.concatenate(queries))
    kind = docs.schema["id"].dataType.simpleString()
    vectors = stored(docs.mapInArrow(_vectors(context.broadcast(known)),
                                     f"id {kind}, n bigint, terms array<int>, times array<int>"), "vectors")
    total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(known), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term asked
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in holders.tolist()])
    model = context.broadcast(([np.searchsorted(known, terms) for terms in queries], weights, total[0], total[1]))
    return (vectors.where("size(terms) > 0")
            .mapInArrow(_searcher(model, k), f"query bigint, id {kind}, score bigint"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", vocabulary: int = VOCABULARY) -> DataFrame:
    """``query, rank, id, score``: for each row of ``queries`` its ``k`` best rows of
    ``docs``, those with score 0 left out."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("name"), F.col(query_text_col).alias("text"))
    name, kind = asked.schema["name"].dataType, docs.schema["id"].dataType.simpleString()
    hasher, groups, size = WordHasher(ALPHANUMERIC), [], vocabulary
    for row in asked.toLocalIterator():
        terms = np.unique(hasher(row["text"]))
        if len(terms):
            if size + len(terms) > vocabulary:
                groups.append([])
                size = 0
            groups[-1].append((row["name"], terms))
            size += len(terms)
    spark, parts = docs.sparkSession, []
    for group in groups:
        names = spark.createDataFrame([(i, n) for i, (n, _) in enumerate(group)], f"query bigint, name {name.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        found = (_search_group(docs, [terms for _, terms in group], k).withColumn("rank", F.row_number().over(best))
                 .where(F.col("rank") <= k))
        parts.append(found.join(names, "query").select(F.col("name").alias("query"), "rank", "id", "score"))
    if not parts:
        return spark.createDataFrame([], f"query {name.simpleString()}, rank int, id {kind}, score bigint")
    return reduce(DataFrame.union, parts)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
