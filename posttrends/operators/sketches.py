"""Approximate aggregates with bounded memory: distinct counts, quantiles,
heavy hitters and a count-min sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: list[str], col: str, name: str, log_size: int = 14) -> DataFrame:
    """Estimate of distinct ``col`` values per group, as a double.

    A theta sketch keeps up to 2^``log_size`` hashes per group. It is exact below
    that number and has a standard error of 2^(-``log_size`` / 2) above it, 0.8 %
    by default. Nulls do not count.
    """
    sketch = F.theta_sketch_agg(col, log_size)
    return df.groupBy(*group).agg(F.theta_sketch_estimate(sketch).cast("double").alias(name))


def approx_quantiles(counts: DataFrame, group: list[str], value: str, quantiles: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per-group approximate quantiles of ``value``; each result is one of the
    group's values with rank error at most 1/``accuracy`` of the group size."""
    qs = list(quantiles.values())
    agg = counts.groupBy(*group).agg(F.percentile_approx(value, qs, accuracy).alias("_q"))
    return agg.select(*group, *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, group: str, key: str, share: float = 0.0375, k: int = 41,
                  tracked: int = 1000) -> DataFrame:
    """Keys holding at least about ``share`` of their group's rows, with
    estimated counts: ``<group>, <key>, n_est``.

    ``tracked`` counters per group bound the memory and the error of a count, a
    few thousandths of the group's rows. ``k`` is the number of keys looked at
    and must exceed 1 / ``share``.
    """
    top = df.groupBy(group).agg(F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("_top"),
                                F.count(F.lit(1)).alias("_total"))
    items = top.select(group, "_total", F.inline("_top"))
    return (items.where(F.col("count") >= F.lit(share) * F.col("_total"))
            .select(group, F.col("item").alias(key), F.col("count").cast("double").alias("n_est")))


# -- count-min sketch ----------------------------------------------------------

def count_min_sketch(weighted: DataFrame, group: str, key: str, weight: str,
                     depth: int = 8, width: int = 8192) -> DataFrame:
    """Counters ``<group>, row, bucket, c`` of a count-min sketch per group.

    Memory per group is at most ``depth`` x ``width`` counters whatever the
    number of distinct keys.
    """
    rows = weighted.select(group, key, weight, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    bucket = F.pmod(F.xxhash64(F.col("row"), F.col(key)), F.lit(width))
    return rows.groupBy(group, "row", bucket.alias("bucket")).agg(F.sum(weight).alias("c"))


def sketch_lookup(sketch: DataFrame, keys: DataFrame, group: str, key: str,
                  depth: int = 8, width: int = 8192) -> DataFrame:
    """Estimate ``n_est`` for every ``<group>, <key>`` row of ``keys``: the
    smallest of its counters, never below the true count."""
    probes = keys.select(group, key, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    probes = probes.withColumn("bucket", F.pmod(F.xxhash64(F.col("row"), F.col(key)), F.lit(width)))
    return (probes.join(sketch, [group, "row", "bucket"])
            .groupBy(group, key).agg(F.min("c").cast("double").alias("n_est")))
