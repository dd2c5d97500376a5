"""Approximate hourly and daily statistics for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.operators import reports as rep
from posttrends.operators import audience, sketches
from posttrends.operators.counts import with_day, with_hour
from posttrends.operators.terms import remove_stop_words
from posttrends.session import stored
from posttrends.sources.tables import read_table


def approx_distinct_authors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct case-sensitive author names per UTC hour."""
    authors = with_hour(read_table(spark, data_dir, "post_authors").where(F.col("ts").isNotNull()))
    return sketches.approx_distinct(authors, ["hour"], "screen_name", "authors_est")


def approx_daily_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hashtags per UTC day."""
    tags = with_day(read_table(spark, data_dir, "post_hashtags").where(F.col("ts").isNotNull()))
    return sketches.approx_distinct(tags, ["day"], "hashtag", "hashtags_est")


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, hashtags holding a large share of all hashtag uses, with
    estimated counts, from bounded per-hour summaries."""
    tags = with_hour(read_table(spark, data_dir, "post_hashtags").where(F.col("ts").isNotNull()))
    return sketches.heavy_hitters(tags.select("hour", "hashtag"), "hour", "hashtag")


def approx_author_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, approximate median, 90th and 99th percentile of posts per author."""
    authors = with_hour(read_table(spark, data_dir, "post_authors").where(F.col("ts").isNotNull()))
    per_author = authors.groupBy("hour", "screen_name").agg(F.count(F.lit(1)).alias("n"))
    return sketches.approx_quantiles(per_author, ["hour"], "n", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_hourly_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of every keyword's count per hour (never below the
    true count)."""
    tok = rep.token_counts(read_table(spark, data_dir, "post_tokens"))
    kw = remove_stop_words(tok, read_table(spark, data_dir, "stop_words"))
    sketch = sketches.count_min_sketch(kw, "hour", "keyword", "n")
    keys = kw.select("hour", "keyword").distinct()
    return sketches.sketch_lookup(sketch, keys, "hour", "keyword")


def span_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many authors posted in the day, the week and the 30 days up to
    each hour, from stored summaries of the hours."""
    hourly = stored(audience.hourly_summaries(read_table(spark, data_dir, "post_authors")), "audience-hours")
    daily = stored(audience.daily_summaries(hourly), "audience-days")
    spans = hourly.select(F.timestamp_seconds(F.col("first") * 3600).alias("hour"),
                          F.explode(F.array(*map(F.lit, (24, 168, 720)))).alias("span_hours"))
    return audience.audience(hourly.union(daily), spans)
