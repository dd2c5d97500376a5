"""Streaming jobs on a small made-up feed delivered as three files, with a
stop and restart between deliveries and one post arriving after its hour
closed."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from posttrends.plans import publish
from posttrends.streaming import archive, monitor
from posttrends.streaming.sources import read_feed_stream

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _post(i, created, name, text):
    return ('{"id":%d,"created_at":"%s","user":{"screen_name":"%s"},"text":"%s"}'
            % (i, created.strftime("%a %b %d %H:%M:%S +0000 %Y"), name, text))


def _at(h, m):
    return T0 + dt.timedelta(hours=h, minutes=m)


FILES = [
    [(_post(1, _at(8, 10), "ana", "#a tram"), _at(8, 11)), (_post(2, _at(8, 20), "bo", "#a the"), _at(8, 21)),
     (_post(3, _at(9, 5), "ana", "#b"), _at(9, 6)), ("{cut", _at(9, 7))],
    [(_post(4, _at(10, 30), "cy", "#c ferry"), _at(10, 31)), (_post(5, _at(8, 40), "ana", "#late"), _at(10, 40)),
     ('{"delete":{"status":{"id":1}}}', _at(10, 41))],
    [(_post(6, _at(12, 0), "bo", "#d"), _at(12, 1)), ("   ", _at(12, 2))],
]


def _deliver(landing, index, rows, first_id):
    table = pa.table({
        "line_id": pa.array(range(first_id, first_id + len(rows)), pa.int64()),
        "archive_file": pa.array(["c001/posts_x"] * len(rows)),
        "received_at": pa.array([pd.Timestamp(r[1]) for r in rows], pa.timestamp("us", tz="UTC")),
        "value": pa.array([r[0] for r in rows]),
    })
    path = os.path.join(landing, f"feed-{index:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _all_lines(spark):
    rows, line = [], 0
    for f in FILES:
        for value, at in f:
            rows.append((line, "c001/posts_x", at, value))
            line += 1
    return spark.createDataFrame(rows, "line_id bigint, archive_file string, received_at timestamp, value string")


def _lists(spark):
    terms = spark.createDataFrame([(1, "tram"), (2, "ferry")], "priority int, term string")
    stops = spark.createDataFrame([("the", "en")], "word string, lang string")
    return terms, stops


def test_archive_stream_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    dest, checkpoint = os.path.join(scratch, "archive"), os.path.join(scratch, "ck")
    first = 0
    for i, rows in enumerate(FILES):
        _deliver(landing, i, rows, first)
        first += len(rows)
        archive.start_archive(read_feed_stream(spark, landing, 1), dest, checkpoint).awaitTermination()
    got = sorted((r.line_id, r.value) for r in archive.read_archive(spark, dest).collect())
    assert got == sorted((r.line_id, r.value) for r in _all_lines(spark).collect())
    again = archive.read_archive(spark, dest).drop("ingest_hour")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, _all_lines(spark).collect()))


def test_kind_counts_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    dest, checkpoint = os.path.join(scratch, "kinds"), os.path.join(scratch, "ck")
    first = 0
    for i, rows in enumerate(FILES):
        _deliver(landing, i, rows, first)
        first += len(rows)
        monitor.start_kind_counts(read_feed_stream(spark, landing, 1), dest, checkpoint).awaitTermination()
    got = sorted((r.ingest_hour.hour, r.kind, r.lines) for r in monitor.read_kind_counts(spark, dest).collect())
    assert got == [(8, "post", 2), (9, "malformed", 1), (9, "post", 1), (10, "delete", 1), (10, "post", 2),
                   (12, "blank", 1), (12, "post", 1)]


def test_kind_counts_include_collectors_that_deliver_late(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    dest, checkpoint = os.path.join(scratch, "kinds"), os.path.join(scratch, "ck")
    for i, hours in enumerate([(8, 20), (9, 10)]):
        _deliver(landing, i, [("   ", _at(h, 0)) for h in hours], 2 * i)
        monitor.start_kind_counts(read_feed_stream(spark, landing, 1), dest, checkpoint).awaitTermination()
    got = sorted((r.ingest_hour.hour, r.lines) for r in monitor.read_kind_counts(spark, dest).collect())
    assert got == [(8, 1), (9, 1), (10, 1), (20, 1)]
