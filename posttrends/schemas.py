"""Declared schemas of the raw feed, the flat tables and the lookup lists."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("archive_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

POST_AUTHORS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("id", T.LongType()),
])

POST_HASHTAGS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("id", T.LongType()),
])

POST_TOKENS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("token", T.StringType()),
    T.StructField("id", T.LongType()),
])

POST_STATUSES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("id", T.LongType()),
])

WATCH_TERMS = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lang", T.StringType()),
])

TABLES = {
    "feed_lines": FEED_LINES,
    "post_authors": POST_AUTHORS,
    "post_hashtags": POST_HASHTAGS,
    "post_tokens": POST_TOKENS,
    "post_statuses": POST_STATUSES,
    "watch_terms": WATCH_TERMS,
    "stop_words": STOP_WORDS,
}

# The value column of each flat table, as the reports read it.
FLAT_VALUE_COLUMN = {
    "post_authors": "screen_name",
    "post_hashtags": "hashtag",
    "post_tokens": "token",
    "post_statuses": "text",
}

# Only the fields of a raw post that the jobs read; everything else in the
# JSON object is skipped by the parser. ``_corrupt`` receives lines that are
# not well-formed JSON or whose fields have an unexpected type.
CORRUPT_COLUMN = "_corrupt"

RAW_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
    T.StructField("text", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# Syntax-only parse: no typed field can fail, so ``_corrupt`` is set only for
# text that is not valid JSON.
RAW_SYNTAX = T.StructType([T.StructField(CORRUPT_COLUMN, T.StringType())])

RAW_DELETE = T.StructType([
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([T.StructField("id", T.LongType())])),
    ])),
])

RAW_LIMIT = T.StructType([
    T.StructField("limit", T.StructType([T.StructField("track", T.LongType())])),
])
