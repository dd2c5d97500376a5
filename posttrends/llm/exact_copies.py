"""Exact duplicate documents by composable polynomial fingerprints.

A text's UTF-8 bytes are the coefficients of a polynomial, evaluated at a fixed
point modulo four primes. All chunks of a text are hashed by one matrix product
and combined by length-shifted arithmetic, ``H(xy) = H(x) * B^len(y) + H(y)``,
so a huge text needs no more working memory than its chunks. Rows are grouped
by fingerprint and length; then every text of a group is compared with the
text of the group's head, chunk by chunk, and rows that differ from it form
groups of their own.

A null text equals an empty one. Rows that repeat both id and text belong to
one group and are kept or dropped together, except by ``drop_copies``, which
leaves one of them. A null id ranks below all others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from posttrends.llm.store import read, stored

# The largest primes below 2^31, and the point of evaluation for each.
PRIMES = np.array([2147483647, 2147483629, 2147483587, 2147483579], np.int64)
POINTS = np.array([1103515245, 214013069, 1566083941, 69069069], np.int64)
CHUNK = 4096  # with bytes and 31-bit powers, a chunk's sum stays below 2^53
PIECE = 65536  # characters that are compared at a time


def shift(length: int) -> np.ndarray:
    """``POINTS ** length`` modulo each prime."""
    return np.array([pow(int(b), length, int(p)) for b, p in zip(POINTS, PRIMES)], np.int64)


def combine(left: np.ndarray, right: np.ndarray, right_length: int) -> np.ndarray:
    """The fingerprint of two texts joined, from those of its parts."""
    return (left * shift(right_length) + right) % PRIMES


class Fingerprinter:
    def __init__(self) -> None:
        powers = np.ones((CHUNK, len(PRIMES)), np.int64)
        for i in range(CHUNK - 2, -1, -1):
            powers[i] = powers[i + 1] * POINTS % PRIMES
        self.powers, self.step = powers.astype(float), shift(CHUNK)

    def __call__(self, data: bytes) -> np.ndarray:
        """Zeros in front change no polynomial, so the first chunk is padded."""
        padded = np.frombuffer(bytes(-len(data) % CHUNK) + data, np.uint8).reshape(-1, CHUNK)
        total = np.zeros(len(PRIMES), np.int64)
        for at in range(0, len(padded), 256):
            for part in (padded[at:at + 256].astype(float) @ self.powers).astype(np.int64) % PRIMES:
                total = (total * self.step + part) % PRIMES
        return total


@F.pandas_udf(BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Length and fingerprint of each text, as 24 bytes."""
    make = Fingerprinter()
    return pd.Series([len(data).to_bytes(8, "big") + make(data).astype(">u4").tobytes()
                      for data in ((text or "").encode() for text in texts)], dtype=object)


def _pieces(text: Column) -> Column:
    count = F.greatest(F.lit(1), F.ceil(F.length(text) / PIECE)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(text, i * PIECE + 1, F.lit(PIECE)))


def _unequal(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``(print, id)`` of rows whose text differs from that of their group's
    head, though the fingerprints are equal."""
    several = groups.where("copies > 1").select("print", "head")
    texts = stored(docs.join(several, "print").select(
        "id", "print", "head", F.posexplode(_pieces(F.col("text"))).alias("at", "piece")), "candidates")
    heads = (texts.where(F.col("id").eqNullSafe(F.col("head"))).groupBy("print", "at")
             .agg(F.first("piece").alias("expected")))
    return (texts.join(heads, ["print", "at"]).where("piece != expected")
            .select("print", "id").distinct())


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: Sequence[str] = (), prints: Column | None = None) -> DataFrame:
    """For each row of ``docs``: ``id``, ``print``, ``keep_id`` (largest id
    with the same text), ``copies`` (rows with that text) and ``kept``, besides
    the columns named in ``carry``.

    ``prints`` replaces the fingerprint, which tests use to force collisions.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.struct(*carry, F.lit(0).alias("_")).alias("carried"))
    docs = docs.withColumn("print", fingerprint("text") if prints is None else prints)
    rows = stored(docs.select("id", "print", "carried"), "prints")
    groups = stored(rows.groupBy("print").agg(F.max("id").alias("head"), F.count("*").alias("copies")), "groups")
    wrong = stored(_unequal(docs, groups), "unequal")
    if not wrong.isEmpty():
        # Tell such texts apart by a second, cryptographic digest.
        hit = wrong.select("print").distinct()
        told = docs.join(hit, "print", "left_semi").withColumn(
            "print", F.concat("print", F.unhex(F.sha2("text", 256)))).select(*rows.columns)
        rows = stored(rows.join(hit, "print", "left_anti").unionByName(told), "prints")
        groups = rows.groupBy("print").agg(F.max("id").alias("head"), F.count("*").alias("copies"))
    return rows.join(groups, "print").select(
        "id", "print", F.col("head").alias("keep_id"), "copies",
        F.col("id").eqNullSafe(F.col("head")).alias("kept"), *[F.col(f"carried.{c}") for c in carry])


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-copy group of every document, with a digest of its text."""
    docs = read(spark, data_dir, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_copies(docs, carry=["text_sha256"]).select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept", "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id."""
    found = stored(exact_copies(docs, id_col, text_col).where("copies > 1"), "copies")
    lost = found.where("not kept").select(F.col("id").alias("__id"), F.col("print").alias("__print")).distinct()
    again = (found.where("kept").groupBy(F.col("id").alias("__id"), F.col("print").alias("__print"))
             .agg(F.count("*").alias("__rows")).where("__rows > 1").drop("__rows"))
    marked = docs.withColumn("__mark", fingerprint(F.coalesce(text_col, F.lit(""))))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__mark") == F.substring("__print", 1, 24))
    single = marked.join(lost.union(again), same, "left_anti").drop("__mark")
    if again.isEmpty():
        return single  # spares a second shuffle of all texts
    repeated = marked.join(again, same, "left_semi").dropDuplicates(["__mark", id_col]).drop("__mark")
    return single.union(repeated)
