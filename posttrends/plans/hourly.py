"""Hourly, daily and range reports over the flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.functions.time import HOUR_MICROS, in_range
from posttrends.operators import reports
from posttrends.operators.counts import daily_counts, hourly_counts, with_hour
from posttrends.operators.ranking import top_k
from posttrends.operators.terms import label_terms, remove_stop_words
from posttrends.sources.tables import read_table

# The span rebuilt by the backfill jobs: first and last hour start, both included.
BACKFILL_FIRST_HOUR = "2026-03-10T00:00:00+00:00"
BACKFILL_LAST_HOUR = "2026-03-12T23:00:00+00:00"

# The range read by the range filter example, half-open [start, end).
RANGE_START = "2026-03-10T08:00:00+00:00"
RANGE_END = "2026-03-10T14:00:00+00:00"

# The one-week range of the range top-k example, half-open [start, end).
WEEK_START = "2026-03-16T00:00:00+00:00"
WEEK_END = "2026-03-23T00:00:00+00:00"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def hourly_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per UTC hour [h, h+1)."""
    return hourly_counts(_t(spark, data_dir, "post_hashtags"), "hashtag", "left")


def hourly_hashtag_counts_closed_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per hour (h, h+1]: on-the-hour posts go to the hour before."""
    return hourly_counts(_t(spark, data_dir, "post_hashtags"), "hashtag", "right")


def hourly_hashtag_counts_closed_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per hour [h, h+1]: on-the-hour posts count in two hours."""
    return hourly_counts(_t(spark, data_dir, "post_hashtags"), "hashtag", "both")


def hourly_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per case-sensitive author name per UTC hour."""
    return hourly_counts(_t(spark, data_dir, "post_authors"), "screen_name", "left")


def label_watch_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token row with the first watch term it contains (null if none)."""
    tokens = _t(spark, data_dir, "post_tokens")
    labelled = label_terms(tokens, _t(spark, data_dir, "watch_terms"))
    return labelled.select("ts", "id", "token", "term")


def hourly_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token rows per UTC hour by watch term; unmatched tokens form the null group."""
    tok = reports.token_counts(_t(spark, data_dir, "post_tokens"))
    return reports.term_counts(tok, _t(spark, data_dir, "watch_terms"))


def remove_stop_words_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token row with its keyword after stop-word removal ('' for stop words)."""
    tokens = _t(spark, data_dir, "post_tokens")
    cleaned = remove_stop_words(tokens, _t(spark, data_dir, "stop_words"))
    return cleaned.select("ts", "id", "token", "keyword")


def hourly_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token rows per UTC hour by keyword; stop words and nulls under ''."""
    tok = reports.token_counts(_t(spark, data_dir, "post_tokens"))
    return reports.keyword_counts(tok, _t(spark, data_dir, "stop_words"))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most used hashtags of every UTC hour."""
    return reports.top_hashtags(_t(spark, data_dir, "post_hashtags"), 10)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 authors with the most posts in every UTC hour."""
    return reports.top_users(_t(spark, data_dir, "post_authors"), 10)


def top_users_closed_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most active authors per hour (h, h+1]."""
    return reports.top_users(_t(spark, data_dir, "post_authors"), 10, "right")


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-term token counts per hour, unmatched tokens included, no limit."""
    return reports.term_occurrences(_t(spark, data_dir, "post_tokens"), _t(spark, data_dir, "watch_terms"))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest keyword groups per hour, the stop-word bucket competing."""
    return reports.top_keywords(_t(spark, data_dir, "post_tokens"), _t(spark, data_dir, "stop_words"), 20)


def top_keywords_no_stop_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest real keywords per hour, without the stop-word bucket."""
    return reports.top_keywords(_t(spark, data_dir, "post_tokens"), _t(spark, data_dir, "stop_words"), 20,
                                keep_stop_bucket=False)


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent raw tokens per hour, stop words kept."""
    return reports.top_tokens(_t(spark, data_dir, "post_tokens"), 100)


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag rows of one half-open time range, as every report filters them."""
    tags = _t(spark, data_dir, "post_hashtags")
    return tags.where(in_range(F.col("ts"), RANGE_START, RANGE_END, "left")).select("ts", "hashtag", "id")


def top_in_range(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top hashtags of one arbitrary half-open range (here one week)."""
    tags = _t(spark, data_dir, "post_hashtags").where(in_range(F.col("ts"), WEEK_START, WEEK_END, "left"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    # A single ranking group: the partial group limit keeps at most k rows per
    # partition, so the final ranking task reads k rows per input partition.
    return top_k(counts.withColumn("_all", F.lit(0)), "hashtag", k, "_all").select("hashtag", "n", "rank")


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most used hashtags of every UTC day."""
    counts = daily_counts(_t(spark, data_dir, "post_hashtags"), "hashtag")
    return top_k(counts, "hashtag", 10, "day")


def daily_term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-term token counts per UTC day, all groups, ranked."""
    tokens = _t(spark, data_dir, "post_tokens")
    per_token = daily_counts(tokens, "token")
    labelled = label_terms(per_token, _t(spark, data_dir, "watch_terms"))
    counts = labelled.groupBy("day", "term").agg(F.sum("n").alias("n"))
    return top_k(counts, "term", None, "day")


def hashtag_hour_over_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hashtag's hourly count beside its count in the hour before."""
    counts = hourly_counts(_t(spark, data_dir, "post_hashtags"), "hashtag")
    prev = counts.select(
        F.timestamp_micros(F.unix_micros("hour") + F.lit(HOUR_MICROS)).alias("hour"),
        "hashtag", F.col("n").alias("prev_n"))
    joined = counts.join(prev, ["hour", "hashtag"], "left")
    return joined.select("hour", "hashtag", "n",
                         F.coalesce("prev_n", F.lit(0)).cast("long").alias("prev_n"),
                         (F.col("n") - F.coalesce("prev_n", F.lit(0))).cast("long").alias("change"))


def top_hashtag_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each hour's top-10 hashtags moved against the previous hour's top 10."""
    top = reports.top_hashtags(_t(spark, data_dir, "post_hashtags"), 10)
    prev = top.select(
        F.timestamp_micros(F.unix_micros("hour") + F.lit(HOUR_MICROS)).alias("hour"),
        "hashtag", F.col("rank").alias("prev_rank"))
    joined = top.join(prev, ["hour", "hashtag"], "left")
    return joined.select("hour", "hashtag", "rank", "prev_rank",
                         (F.col("prev_rank") - F.col("rank")).cast("int").alias("moved"))


def silent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between the first and last post hour in which no post was recorded."""
    present = (with_hour(_t(spark, data_dir, "post_authors").select("ts").where(F.col("ts").isNotNull()))
               .select((F.unix_micros("hour") / F.lit(HOUR_MICROS)).cast("long").alias("h"))
               .distinct())
    bounds = present.agg(F.min("h").alias("lo"), F.max("h").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return spark.createDataFrame([], "hour timestamp")
    # The candidate hours are generated in parallel across partitions, then
    # the present ones are removed with an anti-join.
    span = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "h")
    missing = span.join(present, "h", "left_anti")
    return missing.select(F.timestamp_micros(F.col("h") * F.lit(HOUR_MICROS)).alias("hour"))


def hashtag_author_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's top-10 hashtags with the number of distinct authors whose
    posts carry them, to tell broad trends from a few accounts pushing a tag.

    Columns: hour, hashtag, n, rank, authors.
    """
    tags = _t(spark, data_dir, "post_hashtags")
    top = reports.top_hashtags(tags, 10)
    # Only rows of top hashtags reach the join; the top table holds at most
    # ten rows per hour.
    tagged = with_hour(tags.where(F.col("ts").isNotNull())).join(top.select("hour", "hashtag"),
                                                                 ["hour", "hashtag"], "left_semi")
    post_authors = _t(spark, data_dir, "post_authors").select("id", "screen_name").distinct()
    spread = (tagged.select("hour", "hashtag", "id").distinct()
              .join(post_authors, "id")
              .groupBy("hour", "hashtag").agg(F.count_distinct("screen_name").alias("authors")))
    return (top.join(spread, ["hour", "hashtag"], "left")
            .select("hour", "hashtag", "n", "rank", F.coalesce("authors", F.lit(0)).cast("long").alias("authors")))
