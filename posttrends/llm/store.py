"""Input tables and intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.session import scratch_path
from posttrends.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def without(docs: DataFrame, lost: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose id and hash of the text are among the
    ``(id, mark)`` of ``lost``. Ids alone may be null or repeat."""
    lost = lost.select(F.col("id").alias("__id"), F.col("mark").alias("__mark")).distinct()
    return docs.join(lost, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__mark")), "left_anti")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that
    later steps neither recompute it nor depend on any one executor."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
