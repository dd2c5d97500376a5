"""The four hourly reports: top hashtags, top users, watch terms, top keywords.

Each report counts rows per hour and key, then ranks within the hour by count
descending and key ascending (nulls first). All hours are computed in one pass.
The watch-term and keyword reports share one ``(hour, token)`` count: labels
and stop-word removal depend only on the token, so they run once per distinct
token and hour instead of once per row, and the counts are summed afterwards.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.functions.time import hour_start, in_range, ts_literal, utc
from posttrends.operators.counts import hourly_counts
from posttrends.operators.ranking import top_k
from posttrends.operators.terms import label_terms, remove_stop_words

REPORT_KEYS = {"hashtags": "hashtag", "users": "screen_name", "terms": "term", "keywords": "keyword"}
DEFAULT_K = {"hashtags": 10, "users": 10, "terms": None, "keywords": 20}


def token_counts(tokens: DataFrame, closed: str = "left") -> DataFrame:
    """``hour, token, n`` with null tokens as a group of their own."""
    return hourly_counts(tokens, "token", closed)


def term_counts(tok_counts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """``hour, term, n`` from ``hour, token, n``; unmatched tokens under null."""
    labelled = label_terms(tok_counts, watch_terms)
    return labelled.groupBy("hour", "term").agg(F.sum("n").alias("n"))


def keyword_counts(tok_counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``hour, keyword, n`` from ``hour, token, n``; stop words and nulls under ''."""
    cleaned = remove_stop_words(tok_counts, stop_words)
    return cleaned.groupBy("hour", "keyword").agg(F.sum("n").alias("n"))


def top_hashtags(hashtags: DataFrame, k: int = 10, closed: str = "left") -> DataFrame:
    return top_k(hourly_counts(hashtags, "hashtag", closed), "hashtag", k)


def top_users(authors: DataFrame, k: int = 10, closed: str = "left") -> DataFrame:
    return top_k(hourly_counts(authors, "screen_name", closed), "screen_name", k)


def term_occurrences(tokens: DataFrame, watch_terms: DataFrame, closed: str = "left",
                     keep_unmatched: bool = True) -> DataFrame:
    counts = term_counts(token_counts(tokens, closed), watch_terms)
    if not keep_unmatched:
        counts = counts.where(F.col("term").isNotNull())
    return top_k(counts, "term", None)


def top_keywords(tokens: DataFrame, stop_words: DataFrame, k: int = 20, closed: str = "left",
                 keep_stop_bucket: bool = True) -> DataFrame:
    counts = keyword_counts(token_counts(tokens, closed), stop_words)
    if not keep_stop_bucket:
        counts = counts.where(F.col("keyword") != F.lit(""))
    return top_k(counts, "keyword", k)


def top_tokens(tokens: DataFrame, k: int = 100, closed: str = "left") -> DataFrame:
    return top_k(token_counts(tokens, closed), "token", k)


def _as_report(df: DataFrame, report: str) -> DataFrame:
    key = REPORT_KEYS[report]
    return df.select(F.lit(report).alias("report"), "hour",
                     F.col(key).cast("string").alias("key"), F.col("n").cast("long").alias("n"), "rank")


def _reports(tags: DataFrame, authors: DataFrame, tokens: DataFrame, watch_terms: DataFrame,
             stop_words: DataFrame, k: dict[str, int | None] | None) -> DataFrame:
    ks = {**DEFAULT_K, **(k or {})}
    parts = [
        _as_report(top_k(tags, "hashtag", ks["hashtags"]), "hashtags"),
        _as_report(top_k(authors, "screen_name", ks["users"]), "users"),
        _as_report(top_k(term_counts(tokens, watch_terms), "term", ks["terms"]), "terms"),
        _as_report(top_k(keyword_counts(tokens, stop_words), "keyword", ks["keywords"]), "keywords"),
    ]
    return reduce(DataFrame.unionByName, parts)


def hourly_reports(hashtags: DataFrame, authors: DataFrame, tokens: DataFrame,
                   watch_terms: DataFrame, stop_words: DataFrame, closed: str = "left",
                   k: dict[str, int | None] | None = None) -> DataFrame:
    """All four reports as ``report, hour, key, n, rank``.

    ``key`` is null for unmatched tokens in 'terms' and '' for the stop-word
    bucket in 'keywords'.
    """
    return _reports(hourly_counts(hashtags, "hashtag", closed), hourly_counts(authors, "screen_name", closed),
                    token_counts(tokens, closed), watch_terms, stop_words, k)


def counted(counts: DataFrame, table: str, name: str) -> DataFrame:
    """``hour, <name>, n`` of one flat table from ``table, hour, value, n``."""
    return counts.where(F.col("table") == table).select("hour", F.col("value").alias(name), "n")


def reports_from_counts(counts: DataFrame, watch_terms: DataFrame, stop_words: DataFrame,
                        k: dict[str, int | None] | None = None) -> DataFrame:
    """The four reports from ``table, hour, value, n``, the number of rows of each
    flat table by hour and value."""
    return _reports(counted(counts, "hashtags", "hashtag"), counted(counts, "authors", "screen_name"),
                    counted(counts, "tokens", "token"), watch_terms, stop_words, k)


def hour_span(first_hour: str | datetime, last_hour: str | datetime) -> tuple[datetime, datetime]:
    """Inclusive span of hour starts, as aware UTC datetimes."""
    first, last = utc(first_hour), utc(last_hour)
    if first > last:
        raise ValueError("first_hour is after last_hour")
    return first, last


def span_filter(df: DataFrame, first: datetime, last: datetime, closed: str) -> DataFrame:
    """Rows whose ``ts`` can fall in an hour of the inclusive span. The bound
    reaches the Parquet scan as a pushed filter."""
    end = last + timedelta(hours=1)
    side = "left" if closed == "left" else ("right" if closed == "right" else "both")
    return df.where(in_range(F.col("ts"), first, end, side))


def span_reports(hashtags: DataFrame, authors: DataFrame, tokens: DataFrame,
                 watch_terms: DataFrame, stop_words: DataFrame,
                 first_hour: str | datetime, last_hour: str | datetime,
                 closed: str = "left") -> DataFrame:
    """The four reports for the hours ``first_hour`` .. ``last_hour`` (both included)."""
    first, last = hour_span(first_hour, last_hour)
    tables = [span_filter(t, first, last, closed) for t in (hashtags, authors, tokens)]
    reports = hourly_reports(*tables, watch_terms, stop_words, closed)
    lo = hour_start(ts_literal(first), "left")
    hi = hour_start(ts_literal(last), "left")
    return reports.where((F.col("hour") >= lo) & (F.col("hour") <= hi))
