"""Influence of accounts, surges of watch terms, and audiences of spans, against
brute force on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from posttrends.operators.audience import audience, daily_summaries, hourly_summaries
from posttrends.operators.surges import term_surges

START = dt.datetime(2026, 3, 2)


def dense_influence(accounts, links):
    """The scores as the solution of a system of linear equations."""
    place, n = {a: i for i, a in enumerate(accounts)}, len(accounts)
    moves = np.zeros((n, n))
    for (source, target), times in links.items():
        moves[place[target], place[source]] = times
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    return dict(zip(accounts, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def chain_and_cycles():
    """Cycles of two, three and five accounts, a star whose centre answers one of
    its followers, and a long chain."""
    links = {(f"{size}-{i}", f"{size}-{(i + 1) % size}"): i + 1 for size in (2, 3, 5) for i in range(size)}
    links |= {(f"fan{i}", "star"): 2 for i in range(30)} | {("star", "fan0"): 1}
    return links | {(f"c{i}", f"c{i + 1}"): 1 for i in range(25)} | {("c3", "star"): 3, ("2-0", "c0"): 4}


def random_links():
    rng = random.Random(5)
    return {(f"a{rng.randrange(80)}", f"b{rng.randrange(40)}" if rng.random() < 0.4 else f"a{int(80 * rng.random() ** 3)}"): rng.randrange(1, 9)
            for _ in range(260)}


def test_surges_count_clock_hours(spark):
    rng = random.Random(1)
    hours = sorted({rng.randrange(700) for _ in range(90)} | {0, 168, 169, 337})
    rows = [(START + dt.timedelta(hours=h, minutes=rng.randrange(60)), rng.choice(["flu", "influence", "cold", "x", None]), 1)
            for h in hours for _ in range(rng.randrange(1, 6))]
    terms = spark.createDataFrame([(1, "flu"), (2, "cold"), (3, "flu"), (4, "never")], "priority int, term string")
    found = term_surges(spark.createDataFrame(rows, "ts timestamp, token string, id bigint"), terms).collect()
    tokens, n = Counter(), Counter()
    for ts, token, _ in rows:
        hour = (ts - START) // dt.timedelta(hours=1)
        tokens[hour] += 1
        n[hour, next((t for t in ("flu", "cold") if t in (token or "")), None)] += 1
    assert len(found) == 3 * len(tokens)
    for r in found:
        hour = (r.hour - START) // dt.timedelta(hours=1)
        week = range(hour - 168, hour)
        week_n, week_tokens = sum(n[h, r.term] for h in week), sum(tokens[h] for h in week)
        expected = tokens[hour] * week_n / week_tokens if week_tokens else None
        ratio = n[hour, r.term] / expected if expected else None
        assert (r.n, r.tokens, r.week_n, r.week_tokens) == (n[hour, r.term], tokens[hour], week_n, week_tokens)
        assert (r.expected, r.ratio) == (expected and pytest.approx(expected), ratio and pytest.approx(ratio))


def test_audience_of_spans(spark):
    rng = random.Random(2)
    rows = [(START + dt.timedelta(minutes=rng.randrange(60 * 900)), f"a{int(30_000 * rng.random() ** 2)}") for _ in range(60_000)]
    hourly = hourly_summaries(spark.createDataFrame(rows, "ts timestamp, screen_name string"))
    asked = [(START + dt.timedelta(hours=h), s) for h in (0, 23, 24, 100, 899) for s in (1, 5, 24, 47, 168, 720)]
    spans = spark.createDataFrame(asked, "hour timestamp, span_hours int")
    found = {(r.hour, r.span_hours): r.authors_est for r in audience(hourly.union(daily_summaries(hourly)), spans).collect()}
    for hour, size in asked:
        end = hour + dt.timedelta(hours=1)
        exact = len({name for ts, name in rows if end - dt.timedelta(hours=size) <= ts < end})
        assert found.get((hour, size), 0) == pytest.approx(exact, rel=0.05)


def test_months_take_few_summaries(spark):
    """Every summary is marked with its own author, so the estimate counts them."""
    hourly = spark.range(0, 2400).select(F.col("id").alias("first"), F.lit(1).alias("hours"), F.col("id").cast("string").alias("name"))
    daily = spark.range(0, 2400, 24).select(F.col("id").alias("first"), F.lit(24).alias("hours"), F.concat(F.lit("day"), "id").alias("name"))
    marked = hourly.union(daily).groupBy("first", "hours").agg(F.hll_sketch_agg("name", 14).alias("summary"))
    spans = spark.createDataFrame([(dt.datetime(1970, 3, 1, 10), 720)], "hour timestamp, span_hours int")
    assert audience(marked, spans).first().authors_est == pytest.approx(29 + 24)
