"""Live count of incoming lines per ingest hour and kind.

A stateful streaming aggregation over the arrival hour. It has no watermark, so
a collector that delivers hours late is still counted in full; the state is one
number per hour and kind, a few dozen bytes for each hour of operation. Update
mode emits the changed counts of each micro-batch; they are written as version
``batch id`` (overwritten if the batch is replayed), and readers keep the newest
count per hour and kind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posttrends.functions.time import hour_start
from posttrends.sources import feed as raw

SCHEMA = "ingest_hour timestamp, kind string, lines bigint, version bigint"


def kind_counts_stream(feed: DataFrame) -> DataFrame:
    """Running ``ingest_hour, kind, lines`` of a feed stream."""
    kinds = raw.classify_lines(feed.select("line_id", "received_at", "value"))
    return (kinds.groupBy(hour_start(F.col("received_at")).alias("ingest_hour"), "kind")
            .agg(F.count(F.lit(1)).alias("lines")))


def start_kind_counts(feed: DataFrame, dest: str, checkpoint: str, available_now: bool = True,
                      processing_time: str = "60 seconds") -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(dest, f"version={batch_id}"))

    writer = (kind_counts_stream(feed).writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_kind_counts(spark: SparkSession, dest: str) -> DataFrame:
    """The newest count of every ingest hour and kind."""
    df = spark.read.schema(SCHEMA).parquet(dest)
    newest = df.groupBy("ingest_hour", "kind").agg(F.max("version").alias("version"))
    return df.join(newest, ["ingest_hour", "kind", "version"], "left_semi").select("ingest_hour", "kind", "lines")
