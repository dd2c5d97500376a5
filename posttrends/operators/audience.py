"""Distinct authors of any span of hours, from one small summary per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posttrends.operators.counts import with_hour

LOG_SIZE = 14  # 2^14 registers: a standard error of about 0.8 %, 8 to 16 KB a summary
DAY = 24


def _hour_number(hour: Column) -> Column:
    return (F.unix_seconds(hour) / 3600).cast("bigint")


def hourly_summaries(authors: DataFrame, name: str = "screen_name") -> DataFrame:
    """``first, hours, summary``: a sketch of the distinct authors of each UTC
    hour, ``first`` being its number since 1970 and ``hours`` 1."""
    dated = with_hour(authors.where(F.col("ts").isNotNull()))
    return (dated.groupBy(_hour_number(F.col("hour")).alias("first"))
            .agg(F.hll_sketch_agg(name, LOG_SIZE).alias("summary")).select("first", F.lit(1).alias("hours"), "summary"))


def daily_summaries(hourly: DataFrame) -> DataFrame:
    """The same for UTC days, merged from the summaries of their hours."""
    day = F.col("first") - F.pmod("first", F.lit(DAY))
    return (hourly.groupBy(day.alias("first")).agg(F.hll_union_agg("summary").alias("summary"))
            .select("first", F.lit(DAY).alias("hours"), "summary"))


def audience(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """``hour, span_hours, authors_est``: about how many different authors posted in
    the ``span_hours`` clock hours that end with ``hour``.

    ``summaries`` holds those of hours and days. A span is put together from the
    days that lie in it and the hours at its ends, so a month needs some seventy
    summaries at most, not 720.
    """
    last = _hour_number(F.col("hour"))
    first = last - F.col("span_hours") + 1

    def piece(at: Column) -> Column:
        day = at - F.pmod(at, F.lit(DAY))
        whole = (day >= first) & (day + DAY - 1 <= last)
        return F.struct(F.when(whole, day).otherwise(at).alias("first"), F.when(whole, DAY).otherwise(1).alias("hours"))

    pieces = spans.select("hour", "span_hours", F.inline(F.array_distinct(F.transform(F.sequence(first, last), piece))))
    return (pieces.join(summaries, ["first", "hours"]).groupBy("hour", "span_hours")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double").alias("authors_est")))
