"""What sets an hour apart, and which hashtags belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.operators.ranking import rank_within


def distinctive(counts: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` keys of each hour that exceed their usual level most.

    ``counts`` (``hour, <key>, n``) is read three times and should be stored.
    ``expected`` is what the hour would hold if the key had its overall share;
    ``score`` is the log-likelihood ratio of ``n`` against it.
    """
    total = counts.agg(F.sum("n")).collect()[0][0]
    hours = counts.groupBy("hour").agg(F.sum("n").alias("_hour"))
    keys = counts.groupBy(key).agg(F.sum("n").alias("_key"))
    n, expected = F.col("n"), F.col("expected")
    scored = (counts.join(hours, "hour").join(keys, key)
              .withColumn("expected", F.col("_hour").cast("double") * F.col("_key") / F.lit(total))
              .where(n > expected)
              .withColumn("score", F.round(2 * (n * F.ln(n / expected) - n + expected), 6))
              .where("score > 0"))
    # One sortable value for "score, then n", both descending.
    ranked = rank_within(scored.withColumn("_by", F.struct("score", "n")), ["hour"], key, "_by", k)
    return ranked.select("hour", key, "n", "expected", "score", "rank")


def used_together(tags: DataFrame, post: str = "id", tag: str = "hashtag") -> DataFrame:
    """Pairs of hashtags that share a post: the posts with both and with each, and
    the share of the posts with either that have both. Pairs come from the few
    hashtags of one post, however often a hashtag is used."""
    used = tags.select(F.col(post).alias("_post"), F.col(tag).alias("_tag")).distinct()
    sizes = used.groupBy("_tag").agg(F.count("*").alias("_posts"))
    listed = used.groupBy("_post").agg(F.array_sort(F.collect_list("_tag")).alias("_tags"))
    pairs = (listed.select("_tags", F.posexplode("_tags").alias("_at", "hashtag_a"))
             .select("hashtag_a", F.explode(F.slice("_tags", F.col("_at") + 2, F.size("_tags"))).alias("hashtag_b"))
             .groupBy("hashtag_a", "hashtag_b").agg(F.count("*").alias("posts")))
    either = F.col("posts_a") + F.col("posts_b") - F.col("posts")
    return (pairs.join(sizes.select(F.col("_tag").alias("hashtag_a"), F.col("_posts").alias("posts_a")), "hashtag_a")
            .join(sizes.select(F.col("_tag").alias("hashtag_b"), F.col("_posts").alias("posts_b")), "hashtag_b")
            .select("hashtag_a", "hashtag_b", "posts", "posts_a", "posts_b", (F.col("posts") / either).alias("overlap")))
