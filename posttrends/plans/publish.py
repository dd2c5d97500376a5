"""Jobs that write datasets: flattening, report backfills, CSV export,
compaction, validation, and SQL views over the flat tables.

Each job writes below a fresh folder of the session's shared checkpoint
location (``spark.checkpoint.dir``) and returns rows read back from what it
wrote, so the result reflects the published data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends import schemas
from posttrends.functions.time import hour_from_label, hour_label, hour_start
from posttrends.operators import lateness
from posttrends.operators import reports as rep
from posttrends.operators.tablestats import validation_reason
from posttrends.plans.hourly import BACKFILL_FIRST_HOUR, BACKFILL_LAST_HOUR
from posttrends.session import scratch_path, stored
from posttrends.sources import feed as raw
from posttrends.sources import sinks
from posttrends.sources.tables import read_table

FLAT_SOURCES = ("post_authors", "post_hashtags", "post_tokens", "post_statuses")


def flatten_feed_to(feed: DataFrame, dest: str) -> None:
    """Decode the feed once and write authors, hashtags, tokens, statuses and
    the quarantine of undecodable lines, partitioned by table and hour."""
    sinks.write_flat_tables(sinks.flat_rows(raw.classify_lines(feed)), dest)


def flat_table_summary(spark: SparkSession, dest: str, tables=sinks.FLAT_TABLES) -> DataFrame:
    """``table, hour, rows`` of a dataset written by :func:`flatten_feed_to`."""
    written = spark.read.parquet(dest).where(F.col("table").isin(*tables))
    return (written.groupBy("table", "hour").agg(F.count(F.lit(1)).alias("rows"))
            .select("table", hour_from_label(F.col("hour").cast("string")).alias("hour"), "rows"))


def flatten_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed to the four flat tables in one pass; returns rows written per table and hour."""
    dest = scratch_path(spark, "flat-tables")
    flatten_feed_to(read_table(spark, data_dir, "feed_lines"), dest)
    return flat_table_summary(spark, dest)


def ingest_feed_to(feed: DataFrame, dest: str) -> None:
    """Write decoded posts and quarantined lines side by side in one pass."""
    kinds = raw.classify_lines(feed).where(F.col("kind").isin("post", "blank", "malformed"))
    is_post = F.col("kind") == "post"
    out = kinds.select(
        F.when(is_post, F.lit("posts")).otherwise(F.lit(sinks.QUARANTINE)).alias("table"),
        "line_id", "archive_file", "received_at",
        F.when(~is_post, F.col("value")).alias("value"),
        F.when(~is_post, F.col("kind")).alias("reason"),
        "id", "ts", "screen_name", "text")
    out.write.mode("overwrite").partitionBy("table").parquet(dest)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable raw lines, set aside beside the parsed posts instead of failing."""
    dest = scratch_path(spark, "ingest")
    ingest_feed_to(read_table(spark, data_dir, "feed_lines"), dest)
    return (spark.read.parquet(dest).where(F.col("table") == sinks.QUARANTINE)
            .select("line_id", "archive_file", "received_at", "value", "reason"))


def stored_counts(spark: SparkSession, feed: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """``table, hour, value, n`` of a feed's authors, hashtags and tokens, written
    once so that the reports read the counts and not the feed. With ``hours``
    only their posts are split into tokens and counted."""
    path = scratch_path(spark, "value-counts")
    lines = raw.classify_lines(feed)
    if hours is not None:
        lines = lines.where(F.col("kind") == "post").withColumn("hour", hour_start(F.col("ts"))).join(hours, "hour", "left_semi").drop("hour")
    sinks.value_counts(sinks.flat_rows(lines)).write.partitionBy("table").parquet(path)
    return spark.read.parquet(path).withColumn("hour", hour_from_label(F.col("hour")))


def feed_hourly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed to the four hourly reports, written per report and hour."""
    reports = rep.reports_from_counts(stored_counts(spark, read_table(spark, data_dir, "feed_lines")),
                                      read_table(spark, data_dir, "watch_terms"),
                                      read_table(spark, data_dir, "stop_words"))
    dest = scratch_path(spark, "feed-reports")
    sinks.write_reports(reports, dest)
    return sinks.read_reports(spark, dest)


def repair_reports_to(feed: DataFrame, watch_terms: DataFrame, stop_words: DataFrame, dest: str) -> DataFrame:
    """Rebuild the reports of every hour that got posts after it had closed, and
    return those hours: ``hour, late_posts, first_late_line``."""
    spark = feed.sparkSession
    path = scratch_path(spark, "late-hours")
    lateness.hours_to_repair(raw.parse_posts(feed)).write.parquet(path)
    hours = spark.read.parquet(path)
    counts = stored_counts(spark, feed, hours)
    sinks.write_reports(rep.reports_from_counts(counts, watch_terms, stop_words), dest, hours)
    return hours


def late_post_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose streamed reports missed late posts, after rebuilding their reports."""
    return repair_reports_to(read_table(spark, data_dir, "feed_lines"), read_table(spark, data_dir, "watch_terms"),
                             read_table(spark, data_dir, "stop_words"), scratch_path(spark, "repaired-reports"))


def deleted_ids(feed: DataFrame) -> DataFrame:
    """``id`` of every post that a delete notice of the feed names."""
    named = F.from_json("value", schemas.RAW_DELETE)["delete"]["status"]["id"]
    return (raw.classify_lines(feed).where(F.col("kind") == "delete").select(named.alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def purge_posts(spark: SparkSession, ids: DataFrame, tables: str, reports: str, watch_terms: DataFrame,
                stop_words: DataFrame) -> DataFrame:
    """Remove the posts ``ids`` from the flat tables published at ``tables``, rebuild
    the reports published at ``reports`` for the hours that lose one, and return
    these hours (``hour``).

    Both appear as new versions; earlier ones stay for readers that still use
    them, and whoever keeps the storage may delete them. If no stored post is
    named, nothing is written, so a second purge changes nothing.
    """
    ids = stored(ids, "deleted-ids")
    rows = sinks.read_flat_tables(spark, sinks.published(spark, tables))
    hours = stored(rows.where(F.col("table") == "authors").join(ids, "id", "left_semi").select("hour").distinct(), "purged-hours")
    if not hours.isEmpty():
        folder = sinks.publish(spark, tables, lambda new: sinks.write_sorted_tables(rows.join(ids, "id", "left_anti"), new))
        left = sinks.read_flat_tables(spark, folder).join(hours, "hour", "left_semi")
        counts = stored(sinks.value_counts(left), "value-counts").withColumn("hour", hour_from_label(F.col("hour")))
        sinks.write_reports(rep.reports_from_counts(counts, watch_terms, stop_words), reports,
                            hours.select(hour_from_label(F.col("hour")).alias("hour")))
    return hours.select(hour_from_label(F.col("hour")).alias("hour"))


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's tables and reports, honour its delete notices, and return
    the reports of the hours that lost a post."""
    feed, terms, stops = (read_table(spark, data_dir, name) for name in ("feed_lines", "watch_terms", "stop_words"))
    tables, reports = scratch_path(spark, "flat-tables"), scratch_path(spark, "feed-reports")
    folder = sinks.publish(spark, tables, lambda new: sinks.write_sorted_tables(sinks.flat_rows(raw.classify_lines(feed)), new))
    counts = stored(sinks.value_counts(sinks.read_flat_tables(spark, folder)), "value-counts")
    sinks.write_reports(rep.reports_from_counts(counts.withColumn("hour", hour_from_label(F.col("hour"))), terms, stops), reports)
    hours = purge_posts(spark, deleted_ids(feed), tables, reports, terms, stops)
    return sinks.read_reports(spark, reports).join(hours, "hour", "left_semi").select("report", "hour", "key", "n", "rank")


def span_hours(spark: SparkSession, first_hour, last_hour) -> DataFrame:
    """Every hour from ``first_hour`` to ``last_hour``, both included."""
    first, last = rep.hour_span(first_hour, last_hour)
    start, step = int(first.timestamp()), 3600
    return spark.range(start, int(last.timestamp()) + 1, step).select(F.timestamp_seconds("id").alias("hour"))


def backfill_reports_to(spark: SparkSession, data_dir: str, dest: str, first_hour, last_hour,
                        closed: str = "left") -> None:
    """Rebuild the four reports for an inclusive span of hours under ``dest``,
    replacing exactly those hours, also where a report has no rows any more."""
    reports = rep.span_reports(
        read_table(spark, data_dir, "post_hashtags"), read_table(spark, data_dir, "post_authors"),
        read_table(spark, data_dir, "post_tokens"), read_table(spark, data_dir, "watch_terms"),
        read_table(spark, data_dir, "stop_words"), first_hour, last_hour, closed)
    sinks.write_reports(reports, dest, span_hours(spark, first_hour, last_hour))


def _backfill(spark: SparkSession, data_dir: str, closed: str) -> DataFrame:
    dest = scratch_path(spark, "reports")
    backfill_reports_to(spark, data_dir, dest, BACKFILL_FIRST_HOUR, BACKFILL_LAST_HOUR, closed)
    return sinks.read_reports(spark, dest)


def backfill_hourly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reports for 2026-03-10 00:00 .. 2026-03-12 23:00, hours [h, h+1)."""
    return _backfill(spark, data_dir, "left")


def backfill_hourly_reports_closed_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same span with the legacy hour edge (h, h+1], which reproduces earlier published report files."""
    return _backfill(spark, data_dir, "right")


def export_hourly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report and hour as one headerless CSV file, read back line by line."""
    reports = rep.hourly_reports(
        read_table(spark, data_dir, "post_hashtags"), read_table(spark, data_dir, "post_authors"),
        read_table(spark, data_dir, "post_tokens"), read_table(spark, data_dir, "watch_terms"),
        read_table(spark, data_dir, "stop_words"))
    dest = scratch_path(spark, "export")
    sinks.export_reports_csv(reports, dest)
    return sinks.read_exported_csv(spark, dest)


def merge_shards(*shards: DataFrame) -> DataFrame:
    """Bag union of shards of one table: every row kept, duplicates included."""
    result = shards[0]
    for shard in shards[1:]:
        result = result.unionByName(shard)
    return result


def compact_tables(spark: SparkSession, shards: dict[str, list[DataFrame]], dest: str) -> str:
    """Merge each table's shards and publish one dataset per table, partitioned
    by hour label, with all tables appearing at once; returns their folder."""

    def write(folder: str) -> None:
        for name, parts in shards.items():
            merged = merge_shards(*parts)
            (merged.withColumn("hour", hour_label(hour_start(F.col("ts"))))
             .hint("rebalance", "hour")
             .write.partitionBy("hour").parquet(os.path.join(folder, name)))

    return sinks.publish(spark, dest, write)


def compact_flat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flat tables compacted by hour; returns rows per table and hour."""
    shards = {name: [read_table(spark, data_dir, name)] for name in FLAT_SOURCES}
    dest = scratch_path(spark, "published")
    compact_tables(spark, shards, dest)
    folder = sinks.published(spark, dest)
    parts = []
    for name in FLAT_SOURCES:
        df = spark.read.parquet(os.path.join(folder, name))
        parts.append(df.select(F.lit(name).alias("table"), hour_start(F.col("ts")).alias("hour")))
    return merge_shards(*parts).groupBy("table", "hour").agg(F.count(F.lit(1)).alias("rows"))


def validate_tables_to(spark: SparkSession, data_dir: str, dest: str) -> DataFrame:
    """Tag every flat-table row with its first failing check, write the invalid
    rows to a quarantine table per source, and return the tagged rows."""
    tagged = []
    for name in FLAT_SOURCES:
        value = schemas.FLAT_VALUE_COLUMN[name]
        df = read_table(spark, data_dir, name).withColumn("reason", validation_reason(value))
        (df.where(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(os.path.join(dest, name)))
        tagged.append(df.select(F.lit(name).alias("table"), "reason"))
    return merge_shards(*tagged)


def validate_flat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rows per flat table and reason, after quarantining them."""
    dest = scratch_path(spark, "validation")
    validate_tables_to(spark, data_dir, dest)
    parts = [spark.read.parquet(os.path.join(dest, name)).select(F.lit(name).alias("table"), "reason")
             for name in FLAT_SOURCES]
    return merge_shards(*parts).groupBy("table", "reason").agg(F.count(F.lit(1)).alias("rows"))
