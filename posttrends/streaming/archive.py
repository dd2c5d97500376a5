"""Land the raw message stream in an archive partitioned by ingest hour.

The file sink records every committed micro-batch in its metadata log and the
source offsets live in the checkpoint, so a stopped and restarted query
archives each line exactly once; readers of the archive folder see only
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posttrends.functions.time import hour_from_label, hour_label, hour_start

ARCHIVE_SCHEMA = "line_id bigint, archive_file string, received_at timestamp, value string, ingest_hour string"
TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def start_archive(feed: DataFrame, dest: str, checkpoint: str, available_now: bool = True,
                  processing_time: str = "60 seconds") -> StreamingQuery:
    """Append every line, unparsed, as JSON lines under ``ingest_hour=<label>``.

    JSON lines keep each value byte for byte, including blank and malformed
    lines, tabs and quotes. File name and arrival time are kept too, so the
    archive can be processed again like the feed itself.
    """
    out = feed.select("line_id", "archive_file", "received_at", "value",
                      hour_label(hour_start(F.col("received_at"))).alias("ingest_hour"))
    writer = (out.writeStream.format("json").options(**TIME_FORMAT).option("path", dest)
              .option("checkpointLocation", checkpoint).partitionBy("ingest_hour").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_archive(spark: SparkSession, dest: str) -> DataFrame:
    """Archived lines: ``ingest_hour`` and the four columns of the feed."""
    df = spark.read.schema(ARCHIVE_SCHEMA).options(**TIME_FORMAT).json(dest)
    return df.withColumn("ingest_hour", hour_from_label(F.col("ingest_hour")))
