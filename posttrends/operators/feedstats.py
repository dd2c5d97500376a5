"""Monitoring summaries over the raw feed: archive inventory, collector
gaps, repeated post ids, delete and limit notices, arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttrends import schemas
from posttrends.functions.time import hour_start

GAP_SECONDS = 300


def archive_file_summary(kinds: DataFrame) -> DataFrame:
    """Per archive file: lines, posts, bad lines and first/last arrival."""
    return kinds.groupBy("archive_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "post", 1)).alias("posts"),
        F.count(F.when(F.col("kind").isin("malformed", "blank"), 1)).alias("bad_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def collector_gaps(feed: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Silent periods longer than ``gap_seconds`` between consecutive lines of a
    collector (the ``archive_file`` part before its first '/').

    Two lines in the same ``gap_seconds``-wide time bucket are less than
    ``gap_seconds`` apart, so a gap can only lie between the last line of one
    non-empty bucket and the first line of the next. Only the per-bucket
    minimum and maximum are ordered, never the lines themselves, so a collector
    holding most of the feed does not land in one task.
    """
    width = gap_seconds * 1_000_000
    micros = F.unix_micros("received_at")
    buckets = (feed.select(F.substring_index("archive_file", "/", 1).alias("collector"),
                           "received_at", F.floor(micros / F.lit(width)).alias("bucket"))
               .groupBy("collector", "bucket")
               .agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")))
    w = Window.partitionBy("collector").orderBy("bucket")
    pairs = buckets.select("collector", F.col("last_at").alias("gap_start"),
                           F.lead("first_at").over(w).alias("gap_end"))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return (pairs.where(F.col("gap_end").isNotNull())
            .select("collector", "gap_start", "gap_end", seconds.alias("seconds"))
            .where(F.col("seconds") > F.lit(float(gap_seconds))))


def repeated_post_ids(posts: DataFrame) -> DataFrame:
    """Post ids seen on two or more post lines."""
    return (posts.groupBy("id").agg(
                F.count(F.lit(1)).alias("lines"),
                F.min("line_id").alias("first_line_id"),
                F.max("line_id").alias("last_line_id"),
                F.count_distinct("text").alias("texts"))
            .where(F.col("lines") >= 2))


def delete_notice_summary(kinds: DataFrame) -> DataFrame:
    """Delete notices per ingest hour and how many name a post line of the feed."""
    deletes = (kinds.where(F.col("kind") == "delete")
               .select(hour_start(F.col("received_at")).alias("ingest_hour"),
                       F.from_json("value", schemas.RAW_DELETE)["delete"]["status"]["id"].alias("deleted_id")))
    post_ids = kinds.where(F.col("kind") == "post").select(F.col("id").alias("deleted_id")).distinct()
    flagged = deletes.join(post_ids.withColumn("_seen", F.lit(True)), "deleted_id", "left")
    return flagged.groupBy("ingest_hour").agg(
        F.count(F.lit(1)).alias("deletes"),
        F.count(F.when(F.col("_seen"), 1)).alias("matched"))


def limit_notice_summary(kinds: DataFrame) -> DataFrame:
    """Rate-limit notices per ingest hour with the largest withheld count."""
    limits = (kinds.where(F.col("kind") == "limit")
              .select(hour_start(F.col("received_at")).alias("ingest_hour"),
                      F.from_json("value", schemas.RAW_LIMIT)["limit"]["track"].alias("track")))
    return limits.groupBy("ingest_hour").agg(
        F.count(F.lit(1)).alias("notices"), F.max("track").cast("long").alias("max_track"))


DELAY_BUCKETS = (("under_1m", 60), ("1m_1h", 3_600), ("1h_1d", 86_400))


def late_arrival_profile(posts: DataFrame) -> DataFrame:
    """Post lines per ingest hour by arrival-delay bucket."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    bucket = None
    for name, limit in DELAY_BUCKETS:
        cond = delay < F.lit(float(limit))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_1d"))
    return (posts.select(hour_start(F.col("received_at")).alias("ingest_hour"), bucket.alias("bucket"))
            .groupBy("ingest_hour", "bucket").agg(F.count(F.lit(1)).alias("posts")))
