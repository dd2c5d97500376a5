"""The ordered running maximum and the approximate aggregates against exact
brute-force answers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from posttrends.operators import sketches
from posttrends.operators.ordered import running_max_before
from posttrends.plans import approx, hourly


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(3000):
        arrival = base + dt.timedelta(seconds=rng.randint(0, 5000))
        value = None if rng.random() < 0.02 else base + dt.timedelta(seconds=rng.randint(0, 100000))
        rows.append((i, arrival, value))
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, ts timestamp")
    got = {r.line_id: r.prior for r in running_max_before(df, ["received_at", "line_id"], "ts", "prior").collect()}
    best = None
    for line_id, _, value in sorted(rows, key=lambda r: (r[1], r[0])):
        assert got[line_id] == best, line_id
        if value is not None and (best is None or value > best):
            best = value


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    rows = [("h", "hot")] * 400 + [("h", "warm")] * 60 + [("h", f"k{rng.randint(0, 3000)}") for _ in range(2000)]
    df = spark.createDataFrame(rows, "hour string, tag string").repartition(5)
    got = {r.tag: r.n_est for r in sketches.heavy_hitters(df, "hour", "tag").collect()}
    total = len(rows)
    assert "hot" in got and abs(got["hot"] - 400) <= 0.01 * total
    assert set(got) == {"hot"}


def test_count_min_never_under_and_within_bound(spark, sf001):
    est = approx.approx_hourly_keyword_counts(spark, sf001)
    exact = hourly.hourly_keyword_counts(spark, sf001)
    totals = exact.groupBy("hour").agg(F.sum("n").alias("t"))
    joined = exact.join(est, ["hour", "keyword"], "full").join(totals, "hour")
    bad = joined.where(F.col("n_est").isNull() | F.col("n").isNull() | (F.col("n_est") < F.col("n"))
                       | (F.col("n_est") > F.col("n") + F.col("t") * 0.001))
    assert bad.count() == 0


def test_quantiles_are_observed_counts_within_rank_error(spark, sf001):
    got = approx.approx_author_activity_quantiles(spark, sf001).collect()
    from posttrends.operators.counts import with_hour
    from posttrends.sources.tables import read_table

    per = (with_hour(read_table(spark, sf001, "post_authors")).groupBy("hour", "screen_name").count()
           .groupBy("hour").agg(F.sort_array(F.collect_list("count")).alias("c")).collect())
    counts = {r.hour: r.c for r in per}
    for r in got:
        values = counts[r.hour]
        m = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * m) for k in ranks) <= max(1.0, 0.01 * m)


def test_distinct_estimates_close(spark, sf001):
    got = {r.hour: r.authors_est for r in approx.approx_distinct_authors_per_hour(spark, sf001).collect()}
    exact = {r.hour: r.n for r in hourly.hourly_author_counts(spark, sf001).groupBy("hour")
             .agg(F.count_distinct("screen_name").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_distinct_estimate_of_large_and_repeated_groups(spark):
    """30,000 distinct values, each three times, beside a group of three values and a null."""
    large = spark.range(90_000).selectExpr("'large' AS g", "CAST(id % 30000 AS STRING) AS v")
    small = spark.createDataFrame([("small", v) for v in ["a", "b", "c", "a", None]], "g string, v string")
    got = {r.g: r.n for r in sketches.approx_distinct(large.union(small), ["g"], "v", "n").collect()}
    assert got["small"] == 3
    assert got["large"] != 30_000 and abs(got["large"] - 30_000) <= 0.05 * 30_000
