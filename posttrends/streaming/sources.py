"""Streaming sources: feed lines landing as files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posttrends import schemas
from posttrends.sources.feed import text_lines


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Feed lines (``line_id, archive_file, received_at, value``) arriving as
    files under ``path``, oldest first. A micro-batch takes all files that have
    landed, or ``max_files_per_trigger`` at most."""
    reader = spark.readStream.schema(schemas.FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(path)


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw collector files as a stream of feed lines."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return text_lines(reader.text(path))
