"""Summaries over the flat tables for dashboards and sanity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.functions.time import hour_start
from posttrends.operators.counts import hourly_counts
from posttrends.operators.reports import keyword_counts, token_counts


def hashtag_first_seen(hashtags: DataFrame) -> DataFrame:
    """Per hashtag: first hour, its use in that hour, total use, active hours."""
    counts = hourly_counts(hashtags, "hashtag")
    return counts.groupBy("hashtag").agg(
        F.min("hour").alias("first_hour"),
        F.min_by("n", "hour").cast("long").alias("first_n"),
        F.sum("n").cast("long").alias("total"),
        F.count(F.lit(1)).alias("hours"))


def stop_tokens_per_hour(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``hour, tokens, stop_tokens`` from the shared (hour, token) counts."""
    kw = keyword_counts(token_counts(tokens), stop_words)
    return kw.groupBy("hour").agg(
        F.sum("n").cast("long").alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("keyword") == "", F.col("n"))), F.lit(0)).cast("long").alias("stop_tokens"))


def hourly_stop_word_share(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    per_hour = stop_tokens_per_hour(tokens, stop_words)
    return per_hour.withColumn("share", F.col("stop_tokens") / F.col("tokens"))


def hourly_activity_summary(authors: DataFrame, hashtags: DataFrame, tokens: DataFrame,
                            stop_words: DataFrame) -> DataFrame:
    """One row per hour with author rows: posts, authors, hashtag, token and
    stop-word token rows."""
    a = (authors.where(F.col("ts").isNotNull()).withColumn("hour", hour_start(F.col("ts")))
         .groupBy("hour").agg(F.count(F.lit(1)).alias("author_rows"),
                              F.count_distinct("id").alias("posts"),
                              F.count_distinct("screen_name").alias("authors")))
    h = (hashtags.where(F.col("ts").isNotNull()).withColumn("hour", hour_start(F.col("ts")))
         .groupBy("hour").agg(F.count(F.lit(1)).alias("hashtag_rows")))
    t = stop_tokens_per_hour(tokens, stop_words).withColumnRenamed("tokens", "token_rows")
    out = a.join(h, "hour", "left").join(t, "hour", "left")
    return out.select("hour", "author_rows", "posts", "authors",
                      F.coalesce("hashtag_rows", F.lit(0)).cast("long").alias("hashtag_rows"),
                      F.coalesce("token_rows", F.lit(0)).cast("long").alias("token_rows"),
                      F.coalesce("stop_tokens", F.lit(0)).cast("long").alias("stop_tokens"))


def author_case_collisions(authors: DataFrame) -> DataFrame:
    """Author names that occur in more than one letter case."""
    return (authors.where(F.col("screen_name").isNotNull())
            .groupBy(F.lower("screen_name").alias("name_lower"))
            .agg(F.array_sort(F.collect_set("screen_name")).alias("variants"),
                 F.count(F.lit(1)).alias("posts"))
            .where(F.size("variants") >= 2))


def status_text_lengths(statuses: DataFrame) -> DataFrame:
    """Per hour (null for rows without a time): rows, broken legacy rows and
    text lengths in code points."""
    chars = F.char_length("text").cast("long")
    return (statuses.withColumn("hour", hour_start(F.col("ts")))
            .groupBy("hour").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("ts").isNull() | F.col("id").isNull(), 1)).alias("broken"),
                F.max(chars).alias("max_chars"),
                F.coalesce(F.sum(chars), F.lit(0)).cast("long").alias("total_chars")))


VALIDATION_REASONS = ("null_ts", "null_id", "null_value")


def validation_reason(value_col: str) -> F.Column:
    """First failing check of a flat-table row, or null for a valid row."""
    return (F.when(F.col("ts").isNull(), F.lit("null_ts"))
            .when(F.col("id").isNull(), F.lit("null_id"))
            .when(F.col(value_col).isNull(), F.lit("null_value")))
