"""Watch-term labels and stop-word removal for tokens.

Both lists are kept by people and do not grow with the posts, so they are read
whole and become literals of the plan. The work for each row then stays a plain
expression, without a join or a shuffle, whatever the length of the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.functions.text import keyword_of, watch_term_of


def ordered_terms(watch_terms: DataFrame) -> list[str]:
    """Distinct watch terms in priority order; a repeated term keeps its lowest
    priority."""
    ranked = (watch_terms.where(F.col("term").isNotNull())
              .groupBy("term").agg(F.min("priority").alias("priority"))
              .orderBy("priority", "term"))
    return [r["term"] for r in ranked.collect()]


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """Distinct lower-cased stop words."""
    words = stop_words.where(F.col("word").isNotNull()).select(F.lower("word").alias("w")).distinct()
    return sorted(r["w"] for r in words.collect())


def label_terms(df: DataFrame, watch_terms: DataFrame, token: str = "token", out: str = "term") -> DataFrame:
    """Add ``out``: the first watch term by priority that ``token`` contains
    (case-sensitive literal substring), null when there is none or the token is
    null. Every token contains the empty term."""
    return df.withColumn(out, watch_term_of(F.col(token), ordered_terms(watch_terms)))


def remove_stop_words(df: DataFrame, stop_words: DataFrame, token: str = "token",
                      out: str = "keyword") -> DataFrame:
    """Add ``out``: ``token`` split at white space, stop words (any case) and
    empty pieces removed, the rest joined by '|'. Stop words and null tokens
    give ''."""
    return df.withColumn(out, keyword_of(F.col(token), stop_word_list(stop_words)))
