"""Per-group top-k with a deterministic tie rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: list[str], key: str, n: str = "n",
                k: int | None = None, rank: str = "rank") -> DataFrame:
    """Rank rows within each group by ``n`` descending, then ``key`` ascending
    (byte order, nulls first), so ranks are distinct; keep ranks up to ``k``.

    With a limit, Spark plans a partial group limit before the shuffle, so a
    group never sends more than ``k`` rows per partition to one task.
    """
    order = Window.partitionBy(*group).orderBy(F.col(n).desc(), F.col(key).asc_nulls_first())
    ranked = df.withColumn(rank, F.row_number().over(order))
    if k is not None:
        ranked = ranked.where(F.col(rank) <= F.lit(k))
    return ranked.withColumn(rank, F.col(rank).cast("int"))


def top_k(counts: DataFrame, key: str, k: int | None, group: str | list[str] = "hour",
          n: str = "n") -> DataFrame:
    """``<group>, <key>, n, rank`` for ranks up to ``k`` (all when ``k`` is None)."""
    groups = [group] if isinstance(group, str) else list(group)
    return rank_within(counts, groups, key, n, k).select(*groups, key, n, "rank")
