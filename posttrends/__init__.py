"""Hourly trend reports over a sampled social-media post stream, built on Spark.

Raw collector lines are decoded into posts, flattened into author, hashtag,
token and status tables, and summarised per UTC hour: top hashtags, most
active authors, watch-term counts and top keywords after stop-word removal.
The same DataFrame functions serve batch backfills and Structured Streaming.

Layout:
  functions/  column expressions (tokenizer patterns, hour buckets, stop words)
  sources/    table and raw-feed readers, JSON decoding, line classification
  operators/  DataFrame -> DataFrame building blocks (counts, top-k, flatten)
  plans/      complete jobs over a folder of tables, taking (spark, data_dir)
  streaming/  Structured Streaming forms of the ingest and report jobs
"""

__version__ = "0.1.0"
