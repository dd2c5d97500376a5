"""Decoding, classification and the four hourly reports on a small feed.

The feed lines below are made up for the test: posts, a delete notice, a post
with a non-UTC offset, a post without text and a cut-off line.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from posttrends.operators import flatten
from posttrends.operators import reports as rep
from posttrends.sources import feed as raw
from tests.conftest import feed_frame

SAMPLE = [
    '{"id":1,"created_at":"Mon May 04 08:00:00 +0000 2026","user":{"screen_name":"Ana"},"text":"#Ferry leaves late #ferry"}',
    '{"id":2,"created_at":"Mon May 04 08:15:10 +0000 2026","user":{"screen_name":"ana"},"text":"the #harbour bus"}',
    '{"delete":{"status":{"id":2}}}',
    '{"id":3,"created_at":"Mon May 04 10:30:00 +0200 2026","user":{"screen_name":"Ana"},"text":"nightbuses of la ferrybus"}',
    '{"id":4,"created_at":"Mon May 04 08:59:59 +0000 2026","user":{"screen_name":"Bo"}}',
    '{"id":5,"created_at":"Mon May 04 09:00:00 +0000 2026","user":{"screen_name":"Bo"},"text":"#harbour delayed again"}',
    '{"id":6,"created_at":"Mon May',
]
HOUR = dt.datetime(2026, 5, 4, 8)


@pytest.fixture()
def posts(spark):
    return raw.parse_posts(feed_frame(spark, SAMPLE))


@pytest.fixture()
def lists(spark):
    terms = spark.createDataFrame([(1, "bus"), (2, "ferry"), (3, "delay")], "priority int, term string")
    stops = spark.createDataFrame([("the", "en"), ("of", "en"), ("de", "es"), ("La", "es"), ("por que", "es")],
                                  "word string, lang string")
    return terms, stops


def test_parse_counts(posts):
    assert posts.count() == 5
    assert flatten.authors(posts).count() == 5
    assert flatten.statuses(posts).count() == 4
    assert flatten.hashtags(posts).count() == 4
    assert flatten.tokens(posts).count() == 14


def test_offset_is_converted_to_utc(posts):
    row = posts.where("id = 3").collect()[0]
    assert row.ts == dt.datetime(2026, 5, 4, 8, 30)


def test_classify_kinds(spark):
    lines = SAMPLE + ["", "   ", '{"limit":{"track":5}}', '{"warning":{"code":"X"}}', '{"a":1} trailing',
                      '{"id":"7","created_at":"Sat Dec 08 09:00:00 +0000 2018","user":{"screen_name":"x"}}']
    kinds = {r.line_id: r.kind for r in raw.classify_lines(feed_frame(spark, lines)).collect()}
    assert [kinds[i] for i in range(len(lines))] == [
        "post", "post", "delete", "post", "post", "post", "malformed",
        "blank", "blank", "limit", "other", "malformed", "other"]


def test_text_choice_and_entities(spark):
    lines = ['{"id":9,"created_at":"Mon Mar 02 00:00:00 +0000 2026","user":{"screen_name":"a"},'
             '"text":"short","truncated":true,"extended_tweet":{"full_text":"a &amp;lt; b &gt; c \\u00f1"}}']
    row = raw.parse_posts(feed_frame(spark, lines)).collect()[0]
    assert row.text == "a &lt; b > c ñ"


def test_large_ids_are_exact(spark):
    lines = ['{"id":9223372036854775806,"created_at":"Mon Mar 02 00:00:00 +0000 2026","user":{"screen_name":"a"}}']
    assert raw.parse_posts(feed_frame(spark, lines)).collect()[0].id == 9223372036854775806


def test_strict_parse_fails_on_cut_off_line(spark):
    with pytest.raises(raw.MalformedFeedError, match="line_id=6"):
        raw.parse_posts_strict(feed_frame(spark, SAMPLE))
    assert raw.parse_posts_strict(feed_frame(spark, SAMPLE[:6])).count() == 5


def test_quarantine(spark):
    q = raw.quarantine_lines(feed_frame(spark, SAMPLE + ["  "])).collect()
    assert sorted((r.line_id, r.reason) for r in q) == [(6, "malformed"), (7, "blank")]


def _report(df, key):
    return [(r[key], r.n) for r in df.where(F.col("hour") == HOUR).orderBy("rank").collect()]


EXPECTED = {
    "left": {
        "hashtags": [("#ferry", 2), ("#harbour", 1)],
        "users": [("Ana", 2), ("Bo", 1), ("ana", 1)],
        "terms": [(None, 6), ("bus", 3), ("ferry", 2)],
        "keywords": [("", 3), ("#ferry", 2), ("#harbour", 1), ("bus", 1), ("ferrybus", 1), ("late", 1), ("leaves", 1),
                     ("nightbuses", 1)],
    },
    "right": {
        "hashtags": [("#harbour", 2)],
        "users": [("Bo", 2), ("Ana", 1), ("ana", 1)],
        "terms": [(None, 6), ("bus", 3), ("delay", 1)],
        "keywords": [("", 3), ("#harbour", 2), ("again", 1), ("bus", 1), ("delayed", 1), ("ferrybus", 1), ("nightbuses", 1)],
    },
    "both": {
        "hashtags": [("#ferry", 2), ("#harbour", 2)],
        "users": [("Ana", 2), ("Bo", 2), ("ana", 1)],
        "terms": [(None, 8), ("bus", 3), ("ferry", 2), ("delay", 1)],
        "keywords": [("", 3), ("#ferry", 2), ("#harbour", 2), ("again", 1), ("bus", 1), ("delayed", 1), ("ferrybus", 1),
                     ("late", 1), ("leaves", 1), ("nightbuses", 1)],
    },
}


@pytest.mark.parametrize("closed", ["left", "right", "both"])
def test_four_reports(posts, lists, closed):
    terms, stops = lists
    out = rep.hourly_reports(flatten.hashtags(posts), flatten.authors(posts), flatten.tokens(posts),
                             terms, stops, closed)
    for report, expected in EXPECTED[closed].items():
        assert _report(out.where(F.col("report") == report), "key") == expected, (closed, report)


def test_long_lists_give_the_same_labels(spark):
    """The labels of a list don't change when terms that match nothing follow."""
    from posttrends.operators.terms import label_terms, remove_stop_words

    tokens = spark.createDataFrame([("nightbus",), ("tram",), ("abc",), (None,), ("The",)], "token string")
    for short in ([(1, "bus"), (2, "tram"), (3, "night")], [(1, "bus"), (2, "tram"), (3, "")]):
        long = short + [(10 + i, f"never{i}") for i in range(600)]
        labels = [[r.term for r in label_terms(tokens, spark.createDataFrame(rows, "priority int, term string")).collect()]
                  for rows in (short, long)]
        assert labels[0] == labels[1]
        other = "" if short[2][1] == "" else None
        assert labels[0] == ["bus", "tram", other, None, other]
    stops = spark.createDataFrame([("the", "en")] + [(f"never{i}", "en") for i in range(600)], "word string, lang string")
    assert [r.keyword for r in remove_stop_words(tokens, stops).collect()] == ["nightbus", "tram", "abc", "", ""]


def test_keyword_rules(spark, lists):
    _, stops = lists
    df = spark.createDataFrame([("The",), (None,), ("a  the Music",), ("",), (" of ",), ("por que",)], "token string")
    from posttrends.operators.terms import remove_stop_words

    got = [r.keyword for r in remove_stop_words(df, stops).collect()]
    assert got == ["", "", "a|Music", "", "", "por|que"]


def test_ties_break_by_key(spark):
    counts = spark.createDataFrame([(HOUR, "b", 3), (HOUR, "a", 3), (HOUR, None, 3), (HOUR, "c", 5)],
                                   "hour timestamp, k string, n bigint")
    from posttrends.operators.ranking import top_k

    got = [(r.k, r["rank"]) for r in top_k(counts, "k", 3).orderBy("rank").collect()]
    assert got == [("c", 1), (None, 2), ("a", 3)]


def test_lines_with_two_objects_or_single_quotes_are_malformed(spark):
    """The lines are made up: a valid post, alone and followed by a second object."""
    post = ('{"id": 1234567890123456789, "created_at": "Mon Mar 02 00:00:00 +0000 2026", '
            '"user": {"screen_name": "ana"}, "text": "hi"}')
    lines = feed_frame(spark, [post, post + '{"b": 2}', '{"a": 1}{"b": 2}', "{'a': 1}", '{"a": 1}'])
    kinds = {r.line_id: r.kind for r in raw.classify_lines(lines).collect()}
    assert kinds == {0: "post", 1: "malformed", 2: "malformed", 3: "malformed", 4: "other"}
    assert [r.line_id for r in raw.parse_posts(lines).collect()] == [0]
