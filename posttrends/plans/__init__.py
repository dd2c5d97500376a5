"""Complete jobs over a folder of tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per table (``post_hashtags.parquet``, ``feed_lines.parquet``, ...), and
returns a DataFrame. Jobs that write data put it in a fresh folder below the
session's ``spark.checkpoint.dir`` and return what they read back.
"""
