"""Hours in which a watch term is used more than in the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttrends.operators.reports import term_counts, token_counts
from posttrends.operators.terms import ordered_terms


def term_surges(tokens: DataFrame, watch_terms: DataFrame, hours: int = 168) -> DataFrame:
    """Per hour with tokens and watch term: its count ``n`` among the hour's
    ``tokens``, both counts over the ``hours`` clock hours before (``week_n``,
    ``week_tokens``), the count ``expected`` at that level, and ``ratio`` of both.

    Hours without tokens take up their place in the week. ``expected`` is null
    without a week before, ``ratio`` also where nothing was expected.
    """
    counts = term_counts(token_counts(tokens), watch_terms)
    by_hour = counts.groupBy("hour").agg(
        F.sum("n").alias("tokens"),
        F.map_from_entries(F.collect_list(F.when(F.col("term").isNotNull(), F.struct("term", "n")))).alias("by_term"))
    terms = F.explode(F.array(*map(F.lit, ordered_terms(watch_terms))).cast("array<string>")).alias("term")
    rows = (by_hour.select("hour", terms, "tokens", "by_term")
            .select("hour", "term", F.coalesce(F.try_element_at("by_term", F.col("term")), F.lit(0)).alias("n"), "tokens"))
    # One row per hour and term; the range counts clock hours, not rows.
    week = Window.partitionBy("term").orderBy((F.unix_seconds("hour") / 3600).cast("bigint")).rangeBetween(-hours, -1)
    rows = rows.select("*", *[F.coalesce(F.sum(c).over(week), F.lit(0)).alias(f"week_{c}") for c in ("n", "tokens")])
    expected = F.try_divide((F.col("tokens") * F.col("week_n")).cast("double"), F.col("week_tokens"))
    return rows.withColumn("expected", expected).withColumn("ratio", F.try_divide(F.col("n").cast("double"), "expected"))
