"""Hourly and daily occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.functions.time import hour_start, hour_starts, utc_day


def with_hour(df: DataFrame, closed: str = "left", ts: str = "ts", name: str = "hour") -> DataFrame:
    """Add the UTC hour of ``ts``.

    ``closed`` is "left" ([h, h+1)), "right" ((h, h+1]) or "both" ([h, h+1],
    where a row exactly on an hour boundary appears in both hours).
    """
    if closed == "both":
        return df.withColumn(name, F.explode(hour_starts(F.col(ts), "both")))
    return df.withColumn(name, hour_start(F.col(ts), closed))


def with_day(df: DataFrame, ts: str = "ts", name: str = "day") -> DataFrame:
    return df.withColumn(name, utc_day(F.col(ts)))


def counts(df: DataFrame, group: list[str], name: str = "n") -> DataFrame:
    """Rows per group; partial aggregation before the shuffle absorbs hot keys."""
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias(name))


def hourly_counts(df: DataFrame, key: str, closed: str = "left", ts: str = "ts") -> DataFrame:
    """``hour, <key>, n``: rows per UTC hour and key. Rows with a null ``ts``
    have no hour and are left out."""
    dated = df.select(ts, key).where(F.col(ts).isNotNull())
    return counts(with_hour(dated, closed, ts), ["hour", key])


def daily_counts(df: DataFrame, key: str, ts: str = "ts") -> DataFrame:
    dated = df.select(ts, key).where(F.col(ts).isNotNull())
    return counts(with_day(dated, ts), ["day", key])
