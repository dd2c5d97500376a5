"""Languages of documents by multilingual mixture inference.

Every language is a distribution over byte trigrams, counted over all labelled
documents outside the held-out fold. A document is a mixture of languages:
starting from the most likely one, the language that promises the steepest
gain joins the set, expectation-maximisation finds the proportions, and the
larger set stays only if its log-likelihood gains more than a penalty that
grows with the logarithm of the text's length.

Texts that are null or hold no letter are ``und`` with score 0. The model has
a probability for every language and trigram that was seen, and one for all
trigrams that were not. Three bytes bound their number, and so its size. Without
any labelled document every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.grams import Counter, fold, grams
from posttrends.llm.store import read

N = 3
SMOOTHING = 0.5
PENALTY = 3.0  # trigrams overlap, so each byte is evidence about three times
LETTER = re.compile(r"[^\W\d_]")


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counters: dict[str, Counter] = {}
    for frame in frames:
        for text, lang in zip(frame["text"], frame["lang"]):
            counters.setdefault(lang, Counter(1)).add(grams(text, N), 0)
    for lang, counter in counters.items():
        keys, counts = counter.merge()
        yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts[:, 0]})


def mixture(counts: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """The proportion of each language in a text with ``counts`` of n-grams
    whose probabilities by language are the rows of ``likely``."""
    total, weights = counts.sum(), np.zeros(len(likely))
    score = np.log(likely) @ counts
    chosen = [int(score.argmax())]
    weights[chosen], best = 1.0, score.max()
    while len(chosen) < len(likely):
        promise = (likely / (weights @ likely)) @ counts / total
        promise[chosen] = 0
        if promise.max() <= 1:
            break
        tried = [*chosen, int(promise.argmax())]
        part = likely[tried]
        share = np.append(weights[chosen] * 0.9, 0.1)
        for _ in range(30):
            joint = share[:, None] * part
            share = (joint / joint.sum(axis=0)) @ counts / total
        score = np.log(share @ part) @ counts
        if score - best <= PENALTY * np.log(total):
            break
        chosen, best = tried, score
        weights[chosen] = share
    return weights


def _predictor(model):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, known, table = model.value

        def predict(text: str | None) -> tuple[str, float, dict[str, float]]:
            if not names or not text or not LETTER.search(text):
                return "und", 0.0, {}
            found, counts = np.unique(grams(text, N), return_counts=True)
            at = np.searchsorted(known, found)
            weights = mixture(counts.astype(float), table[:, np.where(known[at] == found, at, len(known) - 1)])
            top = int(weights.argmax())
            return names[top], min(1.0, float(weights[top])), {names[i]: float(weights[i]) for i in np.flatnonzero(weights)}

        for frame in frames:
            found = [predict(text) for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "part": frame["part"], "lang": [x[0] for x in found],
                                "score": [x[1] for x in found], "shares": [x[2] for x in found]})
    return run


def languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """For each row of ``docs``: ``id``, ``held_out`` (whether its language
    label was never used), the main language ``lang``, its share ``score`` and
    the ``shares`` of all languages found."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       fold(id_col).alias("part"))
    counts = (docs.where("part > 0 and lang is not null").select("text", "lang")
              .mapInPandas(_counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .toPandas())
    names = sorted(counts["lang"].unique())
    seen = counts["gram"].to_numpy(np.int64)
    known = np.append(np.unique(seen), np.iinfo(np.int64).max)  # the last column stands for all others
    table = np.full((len(names), len(known)), SMOOTHING)
    if names:
        table[np.searchsorted(names, counts["lang"]), np.searchsorted(known, seen)] += counts["n"].to_numpy(float)
    model = docs.sparkSession.sparkContext.broadcast((names, known, table / table.sum(axis=1, keepdims=True)))
    kind = docs.schema["id"].dataType.simpleString()
    found = docs.select("id", "part", "text").mapInPandas(
        _predictor(model), f"id {kind}, part bigint, lang string, score double, shares map<string, double>")
    return found.select("id", (F.col("part") == 0).alias("held_out"), "lang", "score", "shares")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return languages(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "held_out", F.col("lang").alias("lang_pred"), "score", "shares")
