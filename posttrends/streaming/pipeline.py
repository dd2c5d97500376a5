"""One streaming job from raw feed lines to flat tables and hourly reports.

Every micro-batch is decoded once and written under its own ``batch=<id>``
folder with overwrite semantics, so a batch that is replayed after a failure
replaces its own output instead of adding to it.

Reports come from stored counts, not from rows. Each batch adds its own counts,
taken from its flat rows as written, in one folder, and the state remembers which batches hold counts of each hour.
Once an hour has ``PARTS`` of them, the next batch that touches it writes their
sum. What a batch reads thus depends on the hours it touches, not on the number
of batches before it. The state after each batch (the places of every hour's
counts and the greatest post time) is one small file, from which a restarted
query goes on.

* an hour is emitted once it closes, i.e. once a post later than its end plus
  the lateness allowance has arrived;
* a late post (one for an hour that has already closed) makes its hour emitted
  again in the same micro-batch, so late data is folded in rather than dropped;
  the late post lines are also kept in a side table;
* :meth:`FeedStreamJob.finish` emits the hours still open when input ends.

Report emissions form a versioned log: each micro-batch writes the hours it
emits into one ``version=<n>`` folder, and readers keep the newest version
of each report and hour, so a rebuild never leaves a mix of old and new rows.

Outputs under ``work_dir``: ``flat`` (authors, hashtags, tokens and statuses, by
table and hour), ``quarantine``, ``late``, ``kinds`` (lines per ingest hour and
kind), ``counts``, ``state`` and ``reports``; post volume is computed from
``flat`` when read. Only ``flat`` has a folder for every hour: small files cost
more than the rows in them.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posttrends.functions.time import HOUR_MICROS, hour_from_label, hour_label, hour_start, utc
from posttrends.operators import reports as rep
from posttrends.operators.ordered import running_max_before
from posttrends.sources import feed as raw
from posttrends.sources import sinks

FLAT_SCHEMA = ("line_id bigint, pos int, ts timestamp, value string, id bigint, archive_file string, "
               "batch bigint, table string, hour string")
QUARANTINE_SCHEMA = "line_id bigint, archive_file string, received_at timestamp, value string, reason string"
COUNT_SCHEMA = "table string, hour string, value string, n bigint, batch bigint"
STATE_SCHEMA = "hour string, counts array<bigint>, max_ts bigint"
PARTS = 8  # batches that may hold counts of one hour before they are added up
TOP_TOKENS = 100
REPORT_SCHEMA = "report string, hour string, key string, n bigint, rank int, version bigint"


class FeedStreamJob:
    """Stateful per-batch processing of a feed stream; see the module notes."""

    def __init__(self, spark: SparkSession, work_dir: str, watch_terms: DataFrame, stop_words: DataFrame,
                 lateness_hours: float = 1.0):
        self.spark = spark
        self.work = work_dir
        self.watch_terms = watch_terms
        self.stop_words = stop_words
        self.lateness = int(lateness_hours * HOUR_MICROS)
        self._written: set[int] = set()  # batches whose counts this object wrote and has not deleted

    def path(self, name: str) -> str:
        return os.path.join(self.work, name)

    # -- state ---------------------------------------------------------------
    def _fs(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _path_exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def _state(self, batch_id: int) -> tuple[int | None, dict[str, list[int]]]:
        """After a batch: the greatest post time so far (epoch micros) and, for
        every hour with posts, the batches whose counts add up to its own."""
        path = os.path.join(self.path("state"), f"batch={batch_id}")
        if not self._path_exists(path):
            return None, {}
        rows = self.spark.read.schema(STATE_SCHEMA).parquet(path).collect()
        return max((r["max_ts"] for r in rows), default=None), {r["hour"]: r["counts"] for r in rows}

    def _write_state(self, batch_id: int, max_ts: int | None, hours: dict[str, list[int]]) -> None:
        rows = [(hour, counts, max_ts) for hour, counts in sorted(hours.items())]
        (self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(self.path("state"), f"batch={batch_id}")))

    def _closed(self, hour: str, max_ts: int | None) -> bool:
        """The hour's end plus the allowance is at or before ``max_ts``."""
        end = int(utc(f"{hour}:00:00").timestamp()) * 1_000_000 + HOUR_MICROS + self.lateness
        return max_ts is not None and end <= max_ts

    def _counts(self, hours: dict[str, list[int]]) -> DataFrame:
        """Counts ``table, hour, value, n`` of each hour in the given batches."""
        places = [(h, b) for h, batches in hours.items() for b in batches]
        if not places:
            return self.spark.createDataFrame([], "table string, hour string, value string, n bigint")
        paths = [os.path.join(self.path("counts"), f"batch={b}") for b in sorted({b for _, b in places})]
        df = self.spark.read.schema(COUNT_SCHEMA).option("basePath", self.path("counts")).parquet(*paths)
        wanted = F.broadcast(self.spark.createDataFrame(places, "hour string, batch bigint"))
        return (df.where(F.col("hour").between(min(hours), max(hours))).join(wanted, ["hour", "batch"], "left_semi")
                .select("table", "hour", "value", "n"))

    def _drop_replaced(self, batch_id: int, hours: dict[str, list[int]]) -> None:
        """Delete counts that this object wrote before ``batch_id`` and that no hour
        needs any more, also if the current batch is replayed."""
        needed = {b for batches in hours.values() for b in batches}
        for old in [b for b in self._written if b < batch_id and b not in needed]:
            fs, p = self._fs(os.path.join(self.path("counts"), f"batch={old}"))
            fs.delete(p, True)
            self._written.remove(old)

    # -- per batch -----------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        before, hours = self._state(batch_id - 1)
        self._drop_replaced(batch_id, hours)
        classified = raw.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write_rows(classified, batch_id)
            self._write_late(classified, batch_id, before)
            newest, counts = self._write_counts(classified, batch_id, hours)
        finally:
            classified.unpersist()
        now = max([t for t in (before, *newest.values()) if t is not None], default=None)
        after = hours | counts
        due = {h: b for h, b in after.items()
               if self._closed(h, now) and (h in newest or not self._closed(h, before))}
        self._emit(due, 2 * batch_id)
        self._write_state(batch_id, now, after)

    def _write_rows(self, classified: DataFrame, batch_id: int) -> None:
        """Write the flat tables, the quarantined lines and the number of lines by kind."""
        sub = f"batch={batch_id}"
        (sinks.flat_rows(classified).where(F.col("table") != sinks.QUARANTINE).drop("received_at", "reason")
         .hint("rebalance", "table", "hour").write.mode("overwrite")
         .partitionBy("table", "hour").parquet(os.path.join(self.path("flat"), sub)))
        (classified.where(F.col("kind").isin("blank", "malformed"))
         .select("line_id", "archive_file", "received_at", "value", F.col("kind").alias("reason"))
         .write.mode("overwrite").parquet(os.path.join(self.path("quarantine"), sub)))
        (classified.groupBy(hour_label(hour_start(F.col("received_at"))).alias("ingest_hour"), "kind")
         .agg(F.count(F.lit(1)).alias("lines"))
         .write.mode("overwrite").parquet(os.path.join(self.path("kinds"), sub)))

    def _write_late(self, classified: DataFrame, batch_id: int, before: int | None) -> None:
        """Write the posts that arrived after their hour had closed."""
        posts = classified.where(F.col("kind") == "post").select("line_id", "id", "ts", "received_at")
        seen = running_max_before(posts, ["received_at", "line_id"], "ts", "_prior")
        prior = F.greatest(F.unix_micros("_prior"), F.lit(before).cast("bigint"))
        marked = seen.withColumn("watermark", F.timestamp_micros(prior - F.lit(self.lateness)))
        hour_end = F.unix_micros(hour_start(F.col("ts"))) + F.lit(HOUR_MICROS)
        (marked.where(F.col("watermark").isNotNull() & (hour_end <= F.unix_micros("watermark")))
         .select("line_id", "id", "ts", "received_at", "watermark")
         .write.mode("overwrite").parquet(os.path.join(self.path("late"), f"batch={batch_id}")))

    def _write_counts(self, classified: DataFrame, batch_id: int,
                      hours: dict[str, list[int]]) -> tuple[dict[str, int], dict[str, list[int]]]:
        """Write the counts of the batch. Returns, for each hour of its posts, their
        greatest time and the batches that now hold the hour's counts."""
        # One row per hour of the batch.
        newest = {r["hour"]: r["t"] for r in classified.where(F.col("kind") == "post")
                  .groupBy(hour_label(hour_start(F.col("ts"))).alias("hour")).agg(F.max(F.unix_micros("ts")).alias("t")).collect()}
        full = {h: hours[h] for h in newest if len(hours.get(h, [])) >= PARTS}
        # Reading the written rows is cheaper than splitting the texts a second time.
        counts = sinks.value_counts(self._read(os.path.join("flat", f"batch={batch_id}"), FLAT_SCHEMA))
        if full:
            counts = counts.unionByName(self._counts(full)).groupBy("table", "hour", "value").agg(F.sum("n").alias("n"))
        (counts.hint("rebalance", "hour").sortWithinPartitions("hour")
         .write.mode("overwrite").parquet(os.path.join(self.path("counts"), f"batch={batch_id}")))
        self._written.add(batch_id)
        return newest, {h: [*([] if h in full else hours.get(h, [])), batch_id] for h in newest}

    def finish(self) -> None:
        """Emit every hour not yet closed when the input has ended."""
        if not self._path_exists(self.path("state")):
            return
        fs, folder = self._fs(self.path("state"))
        last = max(int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(folder))
        max_ts, hours = self._state(last)
        # Odd versions sit between the batch before and the batch after.
        self._emit({h: b for h, b in hours.items() if not self._closed(h, max_ts)}, 2 * last + 1)

    # -- reports -------------------------------------------------------------
    def _emit(self, hours: dict[str, list[int]], version: int) -> None:
        """Write the reports of ``hours`` from their counts as one version.
        A replayed batch replaces its version."""
        if not hours:
            return
        counts = (self._counts(hours).groupBy("table", "hour", "value").agg(F.sum("n").alias("n"))
                  .withColumn("hour", hour_from_label(F.col("hour"))))
        tokens = rep.top_k(rep.counted(counts, "tokens", "key"), "key", TOP_TOKENS)
        reports = (rep.reports_from_counts(counts, self.watch_terms, self.stop_words)
                   .unionByName(tokens.withColumn("report", F.lit("tokens"))))
        (reports.withColumn("hour", hour_label(F.col("hour"))).hint("rebalance")
         .write.mode("overwrite").parquet(os.path.join(self.path("reports"), f"version={version}")))

    # -- running -------------------------------------------------------------
    def start(self, feed: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str = "60 seconds") -> StreamingQuery:
        writer = feed.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    # -- readers -------------------------------------------------------------
    def _read(self, name: str, schema: str) -> DataFrame:
        """A written output, or an empty frame before anything was written."""
        if not self._path_exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def reports(self) -> DataFrame:
        """The newest emitted version of the four reports of every hour."""
        return self._emitted().where(F.col("report") != "tokens")

    def top_tokens(self) -> DataFrame:
        """``hour, token, n, rank``: the most frequent raw tokens of every hour."""
        return self._emitted().where(F.col("report") == "tokens").select("hour", F.col("key").alias("token"), "n", "rank")

    def _emitted(self) -> DataFrame:
        df = self._read("reports", REPORT_SCHEMA)
        newest = df.groupBy("report", "hour").agg(F.max("version").alias("version"))
        latest = df.join(newest, ["report", "hour", "version"], "left_semi")
        return latest.select("report", hour_from_label(F.col("hour")).alias("hour"), "key", "n", "rank")

    def flat_summary(self) -> DataFrame:
        df = self._read("flat", FLAT_SCHEMA)
        return (df.groupBy("table", "hour").agg(F.count(F.lit(1)).alias("rows"))
                .select("table", hour_from_label(F.col("hour")).alias("hour"), "rows"))

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA).select("line_id", "archive_file", "received_at", "value", "reason")

    def late_posts(self) -> DataFrame:
        df = self._read("late", "line_id bigint, id bigint, ts timestamp, received_at timestamp, "
                                "watermark timestamp")
        return df.select("line_id", "id", "ts", "received_at", "watermark")

    def kind_counts(self) -> DataFrame:
        df = self._read("kinds", "ingest_hour string, kind string, lines bigint")
        return (df.groupBy("ingest_hour", "kind").agg(F.sum("lines").cast("long").alias("lines"))
                .select(hour_from_label(F.col("ingest_hour")).alias("ingest_hour"), "kind", "lines"))

    def volume(self) -> DataFrame:
        """Posts, distinct authors and distinct post ids per creation hour, over
        every author row the stream has written so far (late posts included)."""
        authors = self._read("flat", FLAT_SCHEMA).where(F.col("table") == "authors")
        return (authors.groupBy("hour").agg(F.count(F.lit(1)).alias("posts"),
                                            F.count_distinct("value").alias("authors"),
                                            F.count_distinct("id").alias("ids"))
                .select(hour_from_label(F.col("hour")).alias("hour"), "posts", "authors", "ids"))
