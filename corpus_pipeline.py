"""Prepares a document collection for language-model training.

The stages drop toxic documents, exact copies, near copies and documents with
benchmark passages, and encode what is left; ``round_trip`` says whether a
document's ids decode to its text. Each stage reads what the one
before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.decontamination import drop_contaminated
from posttrends.llm.encoding import MODEL, decoded, encoded
from posttrends.llm.exact_copies import drop_copies
from posttrends.llm.near_copies import drop_near_copies
from posttrends.llm.store import read, stored
from posttrends.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    back = decoded(encoded(docs, model_file), model_file, text_col="__decoded")
    return back.withColumn("round_trip", F.col("__decoded").eqNullSafe(F.col("text"))).drop("__decoded")


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
