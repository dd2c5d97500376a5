"""Toxic documents by class-conditional Kneser-Ney models of byte n-grams.

Two models, of toxic and of ordinary labelled documents, give every byte a
probability after the three before it. Counts are discounted, and what the
discount frees goes to a distribution that both classes share: in how many
contexts a byte follows the last two. Rare expressions thereby favour
neither class. A document's raw score is the largest difference of the two
log-likelihoods, for each byte, over all passages of fixed length, so that a
long text does not hide one abusive sentence; a logistic curve, fitted on labelled documents
that the models have not seen, turns it into a probability.

The n-gram counts cover the labelled documents outside the held-out fold and
the calibration fold; beyond ``LABELLED`` labels, a sample of that size by the
hash of their ids. Its labels go to all tasks, so that no text is moved to its label. Every n-gram keeps its own ratio. Tasks receive the ratios
as sorted arrays; where these would outgrow a task's memory, they are joined
with the n-grams of the texts instead, with the same scores.

Null and empty texts get the score of a text without evidence. Ids that repeat
among the labels count as toxic if any of their rows is; labels that are null
are ignored. The curve is fitted on the calibration fold, or on all labelled
documents where that fold lacks toxic ones. Without any label of either class
every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.grams import Counter, fold, grams
from posttrends.llm.store import read, stored, without

ORDER = 4
DISCOUNT = 1.0
PASSAGE = 12  # bytes over which the likelihoods are compared
LABELLED = 250_000  # labelled documents that the models learn from, about; with fewer labels, from all
HELD = 8_000_000  # ratios that every task can hold, 12 bytes each
BIN = 0.002  # width of the score classes on which the logistic curve is fitted


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counter = Counter(2)
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            counter.add(grams(text, ORDER), int(toxic))
    keys, counts = counter.merge()
    for at in range(0, len(keys), 100_000):
        yield pd.DataFrame({"gram": keys[at:at + 100_000], "n0": counts[at:at + 100_000, 0], "n1": counts[at:at + 100_000, 1]})


def _ratios(counts: DataFrame) -> DataFrame:
    """``(key, known, ratio)``: the log-likelihood ratio of each n-gram
    (``known``) and, for n-grams never seen, of each context."""
    tail = 256 ** (ORDER - 1)
    counts = counts.withColumn("context", F.floor(F.col("gram") / 256)).withColumn("suffix", F.col("gram") % tail)
    contexts = counts.groupBy("context").agg(*[f(c) for c in (0, 1) for f in (
        lambda c: F.sum(f"n{c}").alias(f"all{c}"), lambda c: F.sum(F.least(f"n{c}", F.lit(DISCOUNT))).alias(f"freed{c}"))])
    suffixes = counts.groupBy("suffix").agg(F.count("*").alias("follows")).withColumn("short", F.floor(F.col("suffix") / 256))
    shorts = suffixes.groupBy("short").agg(F.sum("follows").alias("all"))
    shared = suffixes.join(shorts, "short").select("suffix", (F.col("follows") / F.col("all")).alias("shared"))

    def free(c: int) -> Column:
        """The share of a context's probability that goes to the shared distribution."""
        return F.when(F.col(f"all{c}") > 0, F.col(f"freed{c}") / F.col(f"all{c}")).otherwise(1.0)

    def likelihood(c: int) -> Column:
        own = F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0)) / F.greatest(f"all{c}", F.lit(1))
        return own + free(c) * F.col("shared")

    known = counts.join(contexts, "context").join(shared, "suffix").select(
        F.col("gram").alias("key"), F.lit(True).alias("known"), F.log(likelihood(1) / likelihood(0)).cast("float").alias("ratio"))
    unseen = contexts.select(F.col("context").alias("key"), F.lit(False).alias("known"), F.log(free(1) / free(0)).cast("float").alias("ratio"))
    return known.union(unseen)


def _sorted(keys: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order with their ratios; the last one is above all n-grams."""
    order = np.argsort(keys)
    return np.append(keys[order], np.iinfo(np.int64).max), np.append(ratios[order], np.float32(0))


def _found(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ratio of each key, 0 where the table lacks it, and whether it is there."""
    at = np.searchsorted(table[0], keys)
    held = table[0][at] == keys
    return np.where(held, table[1][at], np.float32(0)), held


def _raw(found: np.ndarray) -> float:
    total = np.concatenate([[0.0], np.cumsum(found, dtype=float)])
    width = min(PASSAGE, len(found))
    return float((total[width:] - total[:len(total) - width]).max()) / PASSAGE


def _scorer(table):
    """Scores texts by a table of all ratios that every task holds."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, contexts = table.value

        def score(text: str | None) -> float:
            keys = grams(text, ORDER)
            found, held = _found(seen, keys)
            found[~held] = _found(contexts, keys[~held] >> 8)[0]
            return _raw(found)

        for frame in frames:
            yield frame[["id", "mark", "part"]].assign(raw=[score(text) for text in frame["text"]])
    return run


def _text_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"mark": frame["mark"], "grams": [np.unique(grams(text, ORDER)) for text in frame["text"]]})


def _score_joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scores texts by the ratios of their own n-grams, which come with them."""
    none = np.zeros(0)
    for frame in frames:
        raw = [_raw(_found(_sorted(np.asarray(none if keys is None else keys, np.int64),
                                   np.asarray(none if ratios is None else ratios, np.float32)), grams(text, ORDER))[0])
               for text, keys, ratios in zip(frame["text"], frame["keys"], frame["ratios"])]
        yield frame[["id", "mark", "part"]].assign(raw=raw)


def _scores(docs: DataFrame, ratios: DataFrame, held: int) -> DataFrame:
    """``(id, mark, part, raw)`` of each row of ``docs``. Up to ``held`` ratios are
    sent to the tasks; more are joined with the n-grams of the texts."""
    kind = f"id {docs.schema['id'].dataType.simpleString()}, mark bigint, part bigint, raw double"
    if ratios.count() <= held:
        table = ratios.toPandas()
        known, keys, values = (table[c].to_numpy(t) for c, t in (("known", bool), ("key", np.int64), ("ratio", np.float32)))
        sent = docs.sparkSession.sparkContext.broadcast((_sorted(keys[known], values[known]), _sorted(keys[~known], values[~known])))
        return docs.mapInPandas(_scorer(sent), kind)
    own = (docs.select("mark", "text").mapInPandas(_text_grams, "mark bigint, grams array<bigint>")
           .select("mark", F.explode("grams").alias("gram")).distinct())
    seen = ratios.where("known").select(F.col("key").alias("gram"), F.col("ratio").alias("seen"))
    contexts = ratios.where("not known").select(F.col("key").alias("context"), F.col("ratio").alias("unseen"))
    pairs = (own.join(seen, "gram", "left").withColumn("context", F.shiftright("gram", 8)).join(contexts, "context", "left")
             .select("mark", F.struct("gram", F.coalesce("seen", "unseen", F.lit(0).cast("float")).alias("ratio")).alias("pair")))
    lists = (pairs.groupBy("mark").agg(F.collect_list("pair").alias("pairs"))
             .select("mark", F.col("pairs.gram").alias("keys"), F.col("pairs.ratio").alias("ratios")))
    return docs.join(lists, "mark", "left").mapInPandas(_score_joined, kind)


def _curve(bins: pd.DataFrame) -> tuple[float, float]:
    """Slope and intercept of the logistic curve, by Newton steps with a weak
    pull towards 0 that keeps separable data finite."""
    x = np.stack([bins["bin"].to_numpy(float) * BIN * 100, np.ones(len(bins))], axis=1)
    y, n, w = bins["toxic"].to_numpy(float), bins["n"].to_numpy(float), np.zeros(2)
    loss = lambda w: np.sum(n * np.logaddexp(0, x @ w) - y * (x @ w)) + 0.005 * w @ w
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + 0.01 * np.eye(2), x.T @ (y - n * p) - 0.01 * w)
        while loss(w + step) > loss(w) + 1e-12 and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w[0] * 100, w[1]


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", held: int = HELD) -> DataFrame:
    """For each row of ``docs``: ``id``, ``held_out`` (whether labels of its id
    were never used) and ``score`` from 0 to 1."""
    return _scored(docs, labels, id_col, text_col, label_col, held).drop("mark")


def _scored(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str = "toxic",
            held: int = HELD) -> DataFrame:
    """The same with ``mark``, a hash of the text."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"),
                       fold(id_col).alias("part"))
    marks = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.max(label_col).cast("int").alias("toxic")).withColumn("part", fold("id")).where("part > 0"))
    share = min(1.0, LABELLED / max(1, marks.where("part > 1").count()))
    sample = marks.where("part > 1").where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("id", "toxic")
    known = docs.where("part > 1").join(F.broadcast(sample), "id").select("text", "toxic")
    counts = stored(known.mapInPandas(_counted, "gram bigint, n0 bigint, n1 bigint").groupBy("gram")
                    .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "grams")
    raw = stored(_scores(docs, stored(_ratios(counts), "ratios"), held), "scores")
    marked = raw.join(marks.drop("part"), "id").groupBy("part", F.round(F.col("raw") / BIN).cast("int").alias("bin"))
    bins = marked.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where("part > 0").toPandas()
    fresh = bins[bins["part"] == 1]
    bins = fresh if 0 < fresh["toxic"].sum() < fresh["n"].sum() else bins
    if not bins["toxic"].sum() or counts.where("n1 > 0").isEmpty():
        score = F.lit(0.0)
    else:
        slope, intercept = _curve(bins)
        score = 1 / (1 + F.exp(-(slope * F.col("raw") + intercept)))
    return raw.select("id", "mark", (F.col("part") == 0).alias("held_out"), score.alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    found = toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return found.select(F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without documents that score 0.5 or more. Each row is
    judged by its own text, also where ids repeat or are null."""
    return without(docs, _scored(docs, labels, id_col, text_col).where("score >= 0.5"), id_col, text_col)
