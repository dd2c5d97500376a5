"""Flat tables from text files, old exports and the stream's archive, and the
removal of deleted posts. All posts and lines are made up for the tests."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from posttrends import schemas
from posttrends.operators import reports as rep
from posttrends.plans import archives, publish
from posttrends.sources import feed as raw
from posttrends.sources import legacy, sinks
from posttrends.streaming.archive import read_archive, start_archive
from posttrends.streaming.sources import read_feed_stream
from tests.conftest import feed_frame

H = dt.datetime(2026, 3, 2, 5)


def post(number, name, text, time="05:10:00"):
    return json.dumps({"id": number, "created_at": f"Mon Mar 02 {time} +0000 2026", "user": {"screen_name": name}, "text": text})


def notice(number):
    return json.dumps({"delete": {"status": {"id": number}}})


ODD_TEXTS = ['a, "b"', "tab\there", "\\", 'ends in \\"', '"', "", " outer ", "two\nlines", "old\r\nbreak", "old\rmac", "\n", "# no comment",
             "\t", "ünï 漢字 🎉", ",", '""', "\\N", "null", "-", "a b"]


def test_text_tables_return_every_value(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    lines = [post(i, "a,b", text) for i, text in enumerate(ODD_TEXTS)] + ["{cut", "", post(3, "again", "#Tag http://x.y/a,b")]
    for name, part in (("one", lines[:7]), ("two", lines[7:])):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(part) + "\n")
    dest = os.path.join(scratch, "flat")
    found = archives.flatten_text_files(spark, folder, dest).collect()
    by_table = {table: Counter((r.value, r.id) for r in found if r.table == table) for table in sinks.FLAT_TABLES}
    assert by_table["statuses"] == Counter([(text, i) for i, text in enumerate(ODD_TEXTS)] + [("#Tag http://x.y/a,b", 3)])
    assert by_table["authors"] == Counter([("a,b", i) for i in range(len(ODD_TEXTS))] + [("again", 3)])
    assert by_table["hashtags"] == {("#tag", 3): 1} and by_table["tokens"][("http://x.y/a,b", 3)] == 1
    assert {r.ts for r in found} == {H + dt.timedelta(minutes=10)}
    bad = spark.read.parquet(os.path.join(dest, "decoded")).where("table = 'quarantine'").collect()
    assert {(r.value, r.reason, os.path.basename(r.archive_file)) for r in bad} == {("{cut", "malformed", "two"), ("", "blank", "two")}


STATUSES = [
    "lost before any record", "2026-03-02 05:00:00\tone\t1", "2026-03-02 05:00:01\ttwo", "", "\tlines\t2",
    "2026-03-02 05:00:02\t3", "2026-03-02 05:00:03\t\t4", "2026-03-02 05:00:04\ta\tb\t5", "2026-13-02 05:00:00\tno time\t6",
    "2026-03-02 05:00:05\tgood alone\t7", "but not with this line", "2026-03-02 05:00:06\ttoo large\t9223372036854775808",
    "2026-03-02 05:00:07\tspace \t8 ", "2026-03-02 05:00:08\tcut off"]
TOKENS = ["2026-03-02 05:00:00,http://a.b/c,d,e,1", "2026-03-02 05:00:00,,2", "2026-03-02 05:00:00,3", "2026-02-30 05:00:00,x,4",
          "2026-03-02 05:00:00,x,-5", "2026-03-02 05:00:00\tx\t6", "2026-03-02 05:00:00,x,007"]


@pytest.mark.parametrize("chunk", [100_000, 3])
def test_legacy_records(spark, scratch, monkeypatch, chunk):
    monkeypatch.setattr(legacy, "CHUNK", chunk)
    lines = [("c/p_status.csv", i, v) for i, v in enumerate(STATUSES)] + [("c/p_keywords.csv", 100 + i, v) for i, v in enumerate(TOKENS)]
    lines += [("c/p_other.csv", 200, TOKENS[0]), ("c/q_status.csv", 300, "2026-03-02 05:00:09\tother file\t9")]
    dest = os.path.join(scratch, "tables")
    archives.import_legacy_to(spark.createDataFrame(lines, "export_file string, line_id bigint, value string").repartition(3), dest)
    rows = spark.read.parquet(dest).collect()
    good = {r.line_id: (r.kind, (r.ts - H).seconds, r.value, r.id) for r in rows if r.table != "quarantine"}
    assert good == {
        1: ("status", 0, "one", 1), 2: ("status", 1, "two\n\n\tlines", 2), 6: ("status", 3, "", 4),
        7: ("status", 4, "a\tb\t5\n2026-13-02 05:00:00\tno time", 6), 300: ("status", 9, "other file", 9),
        100: ("keywords", 0, "http://a.b/c,d,e", 1), 101: ("keywords", 0, "", 2), 106: ("keywords", 0, "x", 7)}
    broken = {(r.export_file, r.line_id, r.value) for r in rows if r.table == "quarantine"}
    assert broken == {line for line in lines if line[1] in (0, 5, 9, 10, 11, 12, 13, 102, 103, 104, 105)}


def lists(spark):
    return spark.createDataFrame([(1, "news")], "priority int, term string"), spark.createDataFrame([("the", "en")], "word string, lang string")


def test_purge(spark, scratch):
    values = [post(1, "ana", "news #a"), post(2, "bo", "the #a"), post(1, "ana", "news #a"), post(3, "cy", "#b", "07:00:00"),
              post(4, "di", "#c", "09:00:00"), notice(3), notice(1), notice(1), notice(99), '{"delete":{}}']
    feed, tables, reports = feed_frame(spark, values), os.path.join(scratch, "tables"), os.path.join(scratch, "reports")
    sinks.publish(spark, tables, lambda folder: publish.flatten_feed_to(feed, folder))
    counts = publish.stored_counts(spark, feed)
    sinks.write_reports(rep.reports_from_counts(counts, *lists(spark)), reports)

    def rows():
        return sorted((tuple(r) for r in sinks.read_reports(spark, reports).collect()), key=str)

    before, first = rows(), sinks.published(spark, reports)
    hours = publish.purge_posts(spark, publish.deleted_ids(feed), tables, reports, *lists(spark))
    assert {r.hour for r in hours.collect()} == {H, H + dt.timedelta(hours=2)}
    left = feed_frame(spark, [values[1], values[4]])
    assert rows() == sorted((tuple(r) for r in rep.reports_from_counts(publish.stored_counts(spark, left), *lists(spark)).collect()), key=str)
    later = H + dt.timedelta(hours=4)
    assert [r for r in rows() if r[1] == later] == [r for r in before if r[1] == later] != []
    newest = sinks.published(spark, reports)
    assert newest != first and sorted(os.listdir(os.path.join(newest, "report=users"))) == ["hour=2026-03-02T05", "hour=2026-03-02T09"]
    assert {r.id for r in sinks.read_flat_tables(spark, sinks.published(spark, tables)).collect()} == {2, 4}

    assert publish.purge_posts(spark, publish.deleted_ids(feed), tables, reports, *lists(spark)).isEmpty()
    assert sinks.published(spark, reports) == newest


def test_tables_from_the_archive_of_a_stream(spark, scratch):
    landing, archive, tables = (os.path.join(scratch, name) for name in ("landing", "archive", "tables"))
    values = [post(1, "ana", "one #a"), post(2, "bo", None), "{cut", post(3, "cy", "x", "08:30:00"), post(4, "di", "late #b"), post(4, "di", "late #b")]
    feed = feed_frame(spark, values, archive="c0/f1").union(feed_frame(spark, [post(5, "ed", "too late", "06:00:00")], archive="c0/f2")
                                                           .selectExpr("line_id + 10", "archive_file", "received_at + INTERVAL 1 DAY", "value"))
    for part in ("line_id < 4", "line_id >= 4"):  # the stream stops in between and goes on
        feed.where(part).coalesce(1).write.mode("append").parquet(landing)
        start_archive(read_feed_stream(spark, landing), archive, os.path.join(scratch, "checkpoint")).awaitTermination()
    names = schemas.FEED_LINES.names
    assert sorted(map(tuple, read_archive(spark, archive).select(*names).collect())) == sorted(map(tuple, feed.select(*names).collect()))
    expected = {("c0/f1", 5): (4, 3, 6, 3, 2), ("c0/f1", 8): (1, 0, 1, 1, 0), ("c0/f2", 6): (1, 0, 2, 1, 1)}
    for _ in range(2):
        found = archives.rebuild_from_archive(spark, archive, tables).collect()
        assert {(r.archive_file, r.hour.hour): tuple(r)[2:] for r in found} == expected
        assert sinks.read_flat_tables(spark, sinks.published(spark, tables)).where("table = 'authors'").count() == 6
    assert raw.parse_posts(feed).count() == 6
