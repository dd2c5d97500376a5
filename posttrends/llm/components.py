"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``):
    the smallest node that can be reached from it.

    Every pass takes the smallest root among the neighbours and then the root
    of that root, so the number of passes grows with the logarithm of the
    longest chain. Minima are combined before the shuffle, which keeps nodes
    with very many links cheap.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        best = (both.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("best")))
        moved = roots.join(best, "node").select("node", F.least("root", "best").alias("step"), F.col("root").alias("old"))
        after = stored(moved.join(roots.select(F.col("node").alias("step"), "root"), "step")
                       .select("node", F.least("step", "root").alias("root"),
                               (F.least("step", "root") != F.col("old")).alias("moved")), "roots")
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots
