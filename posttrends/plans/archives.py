"""Jobs that turn archives into flat tables: the collector's text files, the
archive that the stream lands, and exports of an earlier system."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends import schemas
from posttrends.functions.time import hour_from_label, hour_start
from posttrends.operators import lateness
from posttrends.plans.publish import ingest_feed_to
from posttrends.session import scratch_path
from posttrends.sources import feed as raw
from posttrends.sources import legacy, sinks
from posttrends.sources.tables import table_path
from posttrends.streaming.archive import read_archive


def flatten_text_files(spark: SparkSession, folder: str, dest: str) -> DataFrame:
    """Decode the collector's text files below ``folder`` and write the four flat
    tables as headerless delimited text under ``dest``; returns their rows as read
    back: ``table, ts, value, id``.

    Malformed and blank lines are set aside with their file name, beside the
    decoded posts, in ``dest``/decoded.
    """
    decoded = os.path.join(dest, "decoded")
    ingest_feed_to(raw.read_raw(spark, folder), decoded)
    sinks.write_text_tables(spark.read.parquet(decoded).where(F.col("table") == "posts").drop("line_id"), dest)
    return sinks.read_text_tables(spark, dest)


def rebuild_from_archive(spark: SparkSession, archive: str, dest: str) -> DataFrame:
    """Publish the flat tables anew from an archived stream, and count what each
    archive file gave to each hour: rows of every table, and late posts.

    The archive is all that is read. A rerun publishes the same tables again in
    place of those before.
    """
    feed = read_archive(spark, archive).select(*schemas.FEED_LINES.names)
    folder = sinks.publish(spark, dest, lambda new: sinks.write_sorted_tables(sinks.flat_rows(raw.classify_lines(feed)), new))
    rows = sinks.read_flat_tables(spark, folder).where(F.col("table").isin(*sinks.FLAT_TABLES))
    counted = rows.select("archive_file", hour_from_label(F.col("hour")).alias("hour"), "table")
    late = lateness.late_posts(raw.parse_posts(feed), keep=("archive_file",))
    late = late.select("archive_file", hour_start(F.col("ts")).alias("hour"), F.lit("late_posts").alias("table"))
    names = (*sinks.FLAT_TABLES, "late_posts")
    return counted.unionByName(late).groupBy("archive_file", "hour").agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in names])


def import_legacy_to(lines: DataFrame, dest: str) -> None:
    """Write the records of old exports as four tables under ``dest``, and lines that
    belong to no readable record as its ``quarantine``, in one pass."""
    table = F.when(F.col("id").isNull(), F.lit(sinks.QUARANTINE)).otherwise(F.col("kind"))
    legacy.legacy_records(lines).withColumn("table", table).write.partitionBy("table").parquet(dest)


def import_legacy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old text exports as typed rows, with commas, tabs and line breaks restored."""
    dest = scratch_path(spark, "legacy-tables")
    import_legacy_to(spark.read.parquet(table_path(data_dir, "legacy_lines")), dest)
    return spark.read.parquet(dest).where(F.col("table") != sinks.QUARANTINE).select("line_id", "kind", "ts", "value", "id")
