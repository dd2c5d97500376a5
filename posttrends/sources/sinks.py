"""Writers: flat tables, hourly reports, CSV export and atomic publish.

All writers partition by an hour label (``yyyy-MM-ddTHH``, UTC) and rebalance
rows on their partition columns first, so each hour gets few files and a hot
hour is split by adaptive execution instead of landing in one task.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posttrends.functions.text import hashtags_of, tokens_of
from posttrends.functions.time import hour_from_label, hour_label, hour_start
from posttrends.operators.flatten import authors, hashtags, statuses, tokens
from posttrends.session import stored

FLAT_TABLES = ("authors", "hashtags", "tokens", "statuses")
QUARANTINE = "quarantine"
VALUE_NAMES = {"authors": "screen_name", "hashtags": "hashtag", "tokens": "token", "statuses": "text"}

FLAT_SCHEMA = ("line_id bigint, pos int, ts timestamp, value string, id bigint, archive_file string, "
               "received_at timestamp, reason string, table string, hour string")
_ROW = ("struct<table:string,line_id:bigint,pos:int,ts:timestamp,value:string,id:bigint,"
        "archive_file:string,received_at:timestamp,reason:string>")


def _row(table: str, value: Column, pos: Column | None = None, when: Column | None = None) -> Column:
    row = F.struct(
        F.lit(table).alias("table"), F.col("line_id").alias("line_id"),
        (pos if pos is not None else F.lit(None)).cast("int").alias("pos"),
        F.col("ts").alias("ts"), value.cast("string").alias("value"), F.col("id").alias("id"),
        F.col("archive_file"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("reason"))
    one = F.array(row).cast(f"array<{_ROW}>")
    empty = F.array().cast(f"array<{_ROW}>")
    return one if when is None else F.when(when, one).otherwise(empty)


def _matches(table: str, matches: Column) -> Column:
    rows = F.transform(matches, lambda v, i: F.struct(
        F.lit(table).alias("table"), F.col("line_id").alias("line_id"), (i + 1).cast("int").alias("pos"),
        F.col("ts").alias("ts"), v.alias("value"), F.col("id").alias("id"),
        F.col("archive_file"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("reason")))
    return F.coalesce(rows.cast(f"array<{_ROW}>"), F.array().cast(f"array<{_ROW}>"))


def flat_rows(classified: DataFrame) -> DataFrame:
    """Fan each classified feed line out into its flat-table rows.

    Posts give one author row, a status row when they have text, and one row
    per hashtag and token; blank and malformed lines give a quarantine row;
    notices give nothing. The input is scanned and decoded once for all five
    outputs. Output: ``table, hour, line_id, pos, ts, value, id, archive_file,
    received_at, reason`` where ``hour`` is the UTC hour label of the post (or
    of the arrival, for quarantined lines).
    """
    is_post = F.col("kind") == "post"
    bad = F.col("kind").isin("blank", "malformed")
    quarantine = F.struct(
        F.lit(QUARANTINE).alias("table"), F.col("line_id"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("timestamp").alias("ts"), F.col("value").alias("value"), F.lit(None).cast("bigint").alias("id"),
        F.col("archive_file"), F.col("received_at"), F.col("kind").alias("reason"))
    parts = F.concat(
        _row("authors", F.col("screen_name"), when=is_post),
        _row("statuses", F.col("text"), when=is_post & F.col("text").isNotNull()),
        F.when(is_post, _matches("hashtags", hashtags_of(F.col("text")))).otherwise(F.array().cast(f"array<{_ROW}>")),
        F.when(is_post, _matches("tokens", tokens_of(F.col("text")))).otherwise(F.array().cast(f"array<{_ROW}>")),
        F.when(bad, F.array(quarantine).cast(f"array<{_ROW}>")).otherwise(F.array().cast(f"array<{_ROW}>")),
    )
    # All rows of a line share its hour, so the label is made before they fan out.
    when = F.when(bad, F.col("received_at")).otherwise(F.col("ts"))
    return (classified.withColumn("_hour", hour_label(hour_start(when)))
            .select("_hour", F.explode(parts).alias("r")).select("r.*", F.col("_hour").alias("hour")))


def value_counts(rows: DataFrame) -> DataFrame:
    """``table, hour, value, n``: authors, hashtags and tokens of
    :func:`flat_rows` counted by hour label and value."""
    return (rows.where(F.col("table").isin("authors", "hashtags", "tokens"))
            .groupBy("table", "hour", "value").agg(F.count(F.lit(1)).alias("n")))


def write_sorted_tables(rows: DataFrame, dest: str) -> None:
    """Write :func:`flat_rows` output partitioned by table, each file in order of the
    hour. For tables that are written anew as a whole: scans skip row groups of
    other hours, without a file for every hour."""
    (rows.hint("rebalance", "table").sortWithinPartitions("table", "hour")
     .write.mode("overwrite").partitionBy("table").parquet(dest))


def write_flat_tables(rows: DataFrame, dest: str, mode: str = "overwrite") -> None:
    """Write :func:`flat_rows` output as one dataset partitioned by table and hour."""
    (rows.hint("rebalance", "table", "hour")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("table", "hour").parquet(dest))


def read_flat_tables(spark: SparkSession, dest: str) -> DataFrame:
    """All rows written by :func:`write_flat_tables` or :func:`write_sorted_tables`."""
    return spark.read.schema(FLAT_SCHEMA).parquet(dest)


def read_flat_output(spark: SparkSession, dest: str, table: str) -> DataFrame:
    """One table written by :func:`write_flat_tables`, with its own column names."""
    df = spark.read.parquet(dest).where(F.col("table") == table)
    if table == QUARANTINE:
        return df.select("line_id", "archive_file", "received_at", "value", "reason")
    cols = ["line_id", "ts", F.col("value").alias(VALUE_NAMES[table]), "id"]
    if table in ("hashtags", "tokens"):
        cols.insert(1, "pos")
    return df.select(*cols)


def _writers(df: DataFrame) -> int:
    """Number of write tasks for small per-hour groups: every core writes.

    Report groups hold at most k rows each, so hash partitioning on the
    partition columns cannot skew; an explicit count keeps adaptive execution
    from merging all hours into one task that writes every file alone.
    """
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


REPORT_SCHEMA = "key string, n bigint, rank int, report string, hour string"


def write_reports(reports: DataFrame, dest: str, hours: DataFrame | None = None) -> None:
    """Publish ``report, hour, key, n, rank`` partitioned by report and hour label.

    A rerun replaces the reports of ``hours`` (a column ``hour``; by default those
    present in ``reports``) and keeps those of all other hours. An hour left
    without rows has no partition in the new version. Reports are small, so the
    rows to keep are copied, and readers never see half a rerun.
    """
    spark = reports.sparkSession
    fresh = reports.withColumn("hour", hour_label(F.col("hour")))
    if has_published(spark, dest):
        fresh = stored(fresh, "reports")
        replaced = fresh.select("report", "hour") if hours is None else hours.select(hour_label(F.col("hour")).alias("hour"))
        kept = spark.read.schema(REPORT_SCHEMA).parquet(published(spark, dest)).join(replaced, replaced.columns, "left_anti")
        fresh = fresh.unionByName(kept)

    def write(folder: str) -> None:
        (fresh.repartition(_writers(reports), "report", "hour").sortWithinPartitions("report", "hour", "rank")
         .write.partitionBy("report", "hour").parquet(folder))

    publish(spark, dest, write)


def read_reports(spark: SparkSession, dest: str) -> DataFrame:
    """The reports published last."""
    df = spark.read.schema(REPORT_SCHEMA).parquet(published(spark, dest))
    return df.select("report", hour_from_label(F.col("hour")).alias("hour"), "key", "n", "rank")


# Null keys are written as an empty field and '' as a quoted empty field, so
# the two read back differently.
CSV_WRITE_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""'}
# On read, an unquoted empty field becomes the parser's null marker (which no
# key equals) and then null; a quoted empty field stays ''.
CSV_READ_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": ""}


def export_reports_csv(reports: DataFrame, dest: str) -> None:
    """One headerless ``key,n`` CSV file per report and hour, lines in rank order.

    Each (report, hour) group is a top-k result, so one task writes it whole
    into a single file. Null keys are written as nothing and '' as ``""``.
    """
    (reports.withColumn("hour", hour_label(F.col("hour")))
     .repartition(_writers(reports), "report", "hour").sortWithinPartitions("report", "hour", "rank")
     .select("key", "n", "report", "hour")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_WRITE_OPTIONS)
     .partitionBy("report", "hour").csv(dest))


def read_exported_csv(spark: SparkSession, dest: str) -> DataFrame:
    """Read exported report files back: ``report, hour, line_no, key, n``."""
    raw = (spark.read.schema("key string, n bigint").options(**CSV_READ_OPTIONS)
           .option("multiLine", "true").option("basePath", dest).csv(dest)
           .withColumn("_file", F.input_file_name())
           .withColumn("_seq", F.monotonically_increasing_id()))
    order = Window.partitionBy("_file").orderBy("_seq")
    return raw.select("report", hour_from_label(F.col("hour").cast("string")).alias("hour"),
                      F.row_number().over(order).cast("int").alias("line_no"), "key", "n")


# Text tables return every value unchanged: quotes are doubled, '' is written as
# "" and null as nothing, and white space and line breaks are left alone.
TEXT_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC",
                "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _text_options(table: str) -> dict[str, str]:
    return TEXT_OPTIONS | {"sep": "\t" if table == "statuses" else ","}


def write_text_tables(posts: DataFrame, dest: str) -> None:
    """The four flat tables of ``posts`` as headerless ``time, value, id`` text, one
    folder each; statuses are separated by tabs, the others by commas. ``posts``
    is read four times and should be stored."""
    for table, rows in {"authors": authors(posts), "hashtags": hashtags(posts), "tokens": tokens(posts), "statuses": statuses(posts)}.items():
        (rows.select("ts", VALUE_NAMES[table], "id").write.mode("overwrite")
         .options(**_text_options(table), quoteAll="true", nullValue="", emptyValue="").csv(os.path.join(dest, table)))


def read_text_tables(spark: SparkSession, dest: str) -> DataFrame:
    """``table, ts, value, id`` of all text tables."""
    parts = [spark.read.schema("ts timestamp, value string, id bigint")
             .options(**_text_options(table), multiLine="true", nullValue="\u0000", emptyValue="").csv(os.path.join(dest, table))
             .select(F.lit(table).alias("table"), "ts", "value", "id") for table in FLAT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _listed(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def has_published(spark: SparkSession, dest: str) -> bool:
    return bool(_listed(spark, os.path.join(dest, "complete")))


def published(spark: SparkSession, dest: str) -> str:
    """The folder of the newest complete version below ``dest``."""
    names = _listed(spark, os.path.join(dest, "complete"))
    if not names:
        raise FileNotFoundError(f"nothing has been published at {dest}")
    return os.path.join(dest, "versions", names[-1])


def publish(spark: SparkSession, dest: str, write: Callable[[str], None]) -> str:
    """Publish a set of datasets so that readers see all of it or nothing.

    ``write`` fills the folder of a new version. Readers find it through
    :func:`published` once an empty marker file names it complete, which is a
    single step in any store. Until then, or if ``write`` fails, they keep the
    version before; that one is never moved or changed.
    """
    newest = (_listed(spark, os.path.join(dest, "complete")) or ["0"])[-1]
    version = f"{int(newest.split('-')[0]) + 1:010d}-{uuid.uuid4().hex[:8]}"
    folder = os.path.join(dest, "versions", version)
    write(folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(dest, "complete", version))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
    return folder
