"""Flatten decoded posts into the author, status, hashtag and token rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.functions.text import hashtags_of, tokens_of


def _keys(posts: DataFrame) -> list[str]:
    return ["line_id"] if "line_id" in posts.columns else []


def authors(posts: DataFrame) -> DataFrame:
    """One row per post, with or without text: ``[line_id,] ts, screen_name, id``."""
    return posts.select(*_keys(posts), "ts", "screen_name", "id")


def statuses(posts: DataFrame) -> DataFrame:
    """One row per post with text: ``[line_id,] ts, text, id``; text unchanged."""
    return posts.where(F.col("text").isNotNull()).select(*_keys(posts), "ts", "text", "id")


def _explode_matches(posts: DataFrame, matches, name: str) -> DataFrame:
    # posexplode keeps the match order; pos is 1-based. Null or empty text
    # gives an empty array and so no row.
    return (posts.where(F.col("text").isNotNull())
            .select(*_keys(posts), "ts", "id", F.posexplode(matches).alias("pos", name))
            .select(*_keys(posts), (F.col("pos") + 1).cast("int").alias("pos"), name, "ts", "id"))


def hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``[line_id,] pos, hashtag, ts, id``."""
    return _explode_matches(posts, hashtags_of(F.col("text")), "hashtag")


def tokens(posts: DataFrame) -> DataFrame:
    """One row per URL, hashtag or word token: ``[line_id,] pos, token, ts, id``."""
    return _explode_matches(posts, tokens_of(F.col("text")), "token")
