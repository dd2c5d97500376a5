"""Dashboards and sanity checks over the flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posttrends.operators import tablestats
from posttrends.sources.tables import read_table


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hashtag: first hour, use in that hour, total use, active hours."""
    return tablestats.hashtag_first_seen(read_table(spark, data_dir, "post_hashtags"))


def hourly_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per hour: author rows, posts, authors, hashtags, tokens, stop tokens."""
    return tablestats.hourly_activity_summary(
        read_table(spark, data_dir, "post_authors"), read_table(spark, data_dir, "post_hashtags"),
        read_table(spark, data_dir, "post_tokens"), read_table(spark, data_dir, "stop_words"))


def hourly_stop_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each hour's tokens that are stop words."""
    return tablestats.hourly_stop_word_share(read_table(spark, data_dir, "post_tokens"),
                                             read_table(spark, data_dir, "stop_words"))


def author_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author names seen in several letter cases."""
    return tablestats.author_case_collisions(read_table(spark, data_dir, "post_authors"))


def status_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: status rows, broken legacy rows and text lengths."""
    return tablestats.status_text_lengths(read_table(spark, data_dir, "post_statuses"))
