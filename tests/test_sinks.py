"""Writers: report CSV export, status text round trip, backfill reruns,
atomic publish, and the one-pass flat-table writer."""

import datetime as dt
import os

import pytest

from posttrends.plans import publish
from posttrends.sources import feed as raw
from posttrends.sources import sinks
from posttrends.sources.tables import parse_legacy_lines, read_flat
from tests.conftest import feed_frame

H = dt.datetime(2026, 3, 2, 5)


def _reports(spark, rows):
    return spark.createDataFrame(rows, "report string, hour timestamp, key string, n bigint, rank int")


def test_csv_export_round_trip(spark, scratch):
    rows = [("terms", H, None, 9, 1), ("keywords", H, "", 7, 1), ("keywords", H, 'a,"b"', 3, 2),
            ("keywords", H, "x", 1, 3), ("users", H + dt.timedelta(hours=1), "Ana", 2, 1)]
    dest = os.path.join(scratch, "export")
    sinks.export_reports_csv(_reports(spark, rows), dest)
    folders = sorted(os.listdir(os.path.join(dest, "report=keywords")))
    assert folders == ["hour=2026-03-02T05"]
    files = [f for f in os.listdir(os.path.join(dest, "report=keywords", folders[0])) if f.endswith(".csv")]
    assert len(files) == 1
    back = sorted((r.report, r.line_no, r.key, r.n) for r in sinks.read_exported_csv(spark, dest).collect())
    assert back == [("keywords", 1, "", 7), ("keywords", 2, 'a,"b"', 3), ("keywords", 3, "x", 1),
                    ("terms", 1, None, 9), ("users", 1, "Ana", 2)]


def test_reports_rerun_replaces_only_its_hours(spark, scratch):
    dest = os.path.join(scratch, "reports")
    sinks.write_reports(_reports(spark, [("users", H, "a", 1, 1), ("users", H + dt.timedelta(hours=1), "b", 1, 1)]), dest)
    sinks.write_reports(_reports(spark, [("users", H, "c", 5, 1)]), dest)
    got = sorted((r.hour, r.key) for r in sinks.read_reports(spark, dest).collect())
    assert got == [(H, "c"), (H + dt.timedelta(hours=1), "b")]


def test_flat_tables_keep_status_text(spark, scratch):
    # Made-up post whose text holds a tab, a quote and a newline.
    text = 'tab\there "quoted"\nsecond line #Tag'
    value = ('{"id":1,"created_at":"Mon Mar 02 05:10:00 +0000 2026","user":{"screen_name":"a"},"text":%s}'
             % __import__("json").dumps(text))
    dest = os.path.join(scratch, "flat")
    publish.flatten_feed_to(feed_frame(spark, [value, "{broken"]), dest)
    statuses = sinks.read_flat_output(spark, dest, "statuses").collect()
    assert [r.text for r in statuses] == [text]
    assert [r.hashtag for r in sinks.read_flat_output(spark, dest, "hashtags").collect()] == ["#tag"]
    assert [r.reason for r in sinks.read_flat_output(spark, dest, "quarantine").collect()] == ["malformed"]
    summary = {(r.table, r.rows) for r in publish.flat_table_summary(spark, dest).collect()}
    assert summary == {("authors", 1), ("statuses", 1), ("hashtags", 1), ("tokens", 6)}


def test_readers_see_one_complete_version(spark, scratch):
    dest = os.path.join(scratch, "live")

    def seen():
        return spark.read.parquet(os.path.join(sinks.published(spark, dest), "t")).count()

    def version(rows, fail=False):
        def write(folder):
            spark.range(rows).write.parquet(os.path.join(folder, "t"))
            if rows > 3:
                assert seen() == 3  # written, but not published yet
            if fail:
                raise OSError("made up for the test")
        return write

    with pytest.raises(FileNotFoundError):
        sinks.published(spark, dest)
    sinks.publish(spark, dest, version(3))
    with pytest.raises(OSError):
        sinks.publish(spark, dest, version(4, fail=True))
    assert seen() == 3
    sinks.publish(spark, dest, version(5))
    assert seen() == 5


def test_rerun_removes_rows_of_hours_left_empty(spark, scratch):
    dest = os.path.join(scratch, "reports")
    later = H + dt.timedelta(hours=1)
    sinks.write_reports(_reports(spark, [("users", H, "a", 1, 1), ("terms", H, "t", 1, 1), ("users", later, "b", 1, 1)]), dest)
    hours = spark.createDataFrame([(H,)], "hour timestamp")
    sinks.write_reports(_reports(spark, [("users", H, "c", 5, 1)]), dest, hours)
    got = sorted((r.report, r.hour, r.key) for r in sinks.read_reports(spark, dest).collect())
    assert got == [("users", H, "c"), ("users", later, "b")]
    folder = sinks.published(spark, dest)
    assert sorted(name for name in os.listdir(folder) if "=" in name) == ["report=users"]
    assert spark.read.parquet(folder).count() == 2


def test_compact_keeps_duplicates(spark, scratch):
    rows = [(H, "a", 1), (H, "a", 1), (None, "b", None)]
    df = spark.createDataFrame(rows, "ts timestamp, screen_name string, id bigint")
    folder = publish.compact_tables(spark, {"post_authors": [df, df]}, os.path.join(scratch, "pub"))
    assert spark.read.parquet(os.path.join(folder, "post_authors")).count() == 6


def test_text_files_to_flat_tables(spark, scratch):
    """Two made-up collector files, one with a cut-off line."""
    post = '{"id":1,"created_at":"Mon Mar 02 05:10:00 +0000 2026","user":{"screen_name":"a"},"text":"hi #Tag"}'
    for name, text in (("one", post + "\n{cut\n"), ("two", post + "\n")):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    dest = scratch + "-flat"
    publish.flatten_feed_to(raw.read_raw(spark, scratch), dest)
    assert [r.screen_name for r in sinks.read_flat_output(spark, dest, "authors").collect()] == ["a", "a"]
    bad = sinks.read_flat_output(spark, dest, "quarantine").collect()
    assert [(r.value, os.path.basename(r.archive_file)) for r in bad] == [("{cut", "one")]


def test_legacy_lines(spark):
    lines = spark.createDataFrame([("2018-12-08 08:00:01,http://ex.co/a,b,7",), ("2018-12-08 08:00:02,word,8",),
                                   ("2018-12-08 08:00:03,,9",)], "value string")
    got = [tuple(r) for r in parse_legacy_lines(lines, "post_tokens").collect()]
    assert got == [(dt.datetime(2018, 12, 8, 8, 0, 1), "http://ex.co/a", None),
                   (dt.datetime(2018, 12, 8, 8, 0, 2), "word", 8),
                   (dt.datetime(2018, 12, 8, 8, 0, 3), None, 9)]


def test_quoted_csv_flat_round_trip(spark, scratch):
    df = spark.createDataFrame([(H, 'line\nbreak, "q"\tt', 3)], "ts timestamp, text string, id bigint")
    dest = os.path.join(scratch, "csv")
    df.write.option("escape", '"').option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(dest)
    assert [tuple(r) for r in read_flat(spark, dest, "post_statuses", "csv").collect()] == [tuple(df.collect()[0])]
