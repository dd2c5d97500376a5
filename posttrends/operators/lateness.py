"""Posts that arrive after their hour has closed under a lateness allowance.

A stream that closes hour h once it has seen a post time beyond h + 1 hour +
allowance drops later posts for h. The watermark of a post is the greatest
post time among all posts that arrived strictly before it, minus the
allowance; a post is late when its hour ends at or before its watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.functions.time import HOUR_MICROS, hour_start
from posttrends.operators.ordered import running_max_before

ARRIVAL_ORDER = ["received_at", "line_id"]


def with_watermark(posts: DataFrame, allowance_hours: float = 1.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Posts (``line_id, id, ts, received_at`` and the columns ``keep``) with
    their ``watermark``."""
    narrow = posts.select("line_id", "id", "ts", "received_at", *keep)
    seen = running_max_before(narrow, ARRIVAL_ORDER, "ts", "_max_before")
    allowance = int(allowance_hours * HOUR_MICROS)
    return seen.withColumn(
        "watermark", F.timestamp_micros(F.unix_micros("_max_before") - F.lit(allowance))).drop("_max_before")


def late_posts(posts: DataFrame, allowance_hours: float = 1.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, id, ts, received_at, watermark`` of every late post line, and
    the columns ``keep``."""
    marked = with_watermark(posts, allowance_hours, keep)
    hour_end = F.unix_micros(hour_start(F.col("ts"))) + F.lit(HOUR_MICROS)
    return (marked.where(F.col("watermark").isNotNull() & (hour_end <= F.unix_micros("watermark")))
            .select("line_id", "id", "ts", "received_at", "watermark", *keep))


def hours_to_repair(posts: DataFrame, allowance_hours: float = 1.0) -> DataFrame:
    """``hour, late_posts, first_late_line``: hours whose streamed reports
    missed late posts and must be rebuilt by a backfill."""
    late = late_posts(posts, allowance_hours)
    return (late.withColumn("hour", hour_start(F.col("ts")))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("late_posts"),
                                 F.min("line_id").alias("first_late_line")))
