"""Read the project's tables with their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Declared schemas mean no inference pass and a fixed type for every column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttrends import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One project table from ``data_dir`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_flat(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """A flat table (``post_authors``, ``post_hashtags``, ``post_tokens`` or
    ``post_statuses``) stored as Parquet, as quoted CSV, or as the legacy
    headerless comma or tab separated text.

    ``fmt="legacy"`` reads the legacy unquoted exports with
    :func:`read_legacy_csv` (statuses are tab separated).
    """
    schema = schemas.TABLES[kind]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
                .option("multiLine", "true").option("escape", '"')
                .csv(path))
    if fmt == "legacy":
        return read_legacy_csv(spark.read.text(path), kind)
    raise ValueError(f"unknown format {fmt!r}")


def parse_legacy_lines(lines: DataFrame, kind: str, column: str = "value") -> DataFrame:
    """Type legacy unquoted export lines ``time<sep>value<sep>id``.

    The old exporter wrote fields without quoting, so a URL holding a comma
    spilled into extra fields. The value is the second field; the id is kept
    only when the line split into exactly three fields with an integer last
    field, otherwise it is null. Times are ``yyyy-MM-dd HH:mm:ss`` UTC.
    """
    sep = "\t" if kind == "post_statuses" else ","
    parts = F.split(F.col(column), sep)
    n = F.size(parts)
    ts_text = F.element_at(parts, 1)
    micros = F.try_to_timestamp(F.concat(ts_text, F.lit(" +0000")),
                                F.lit("yyyy-MM-dd HH:mm:ss Z"))
    last = F.element_at(parts, -1)
    id_ok = (n == 3) & last.rlike(r"^-?[0-9]{1,19}$")
    value_name = schemas.FLAT_VALUE_COLUMN[kind]
    return lines.select(
        micros.alias("ts"),
        F.nullif(F.when(n >= 2, F.element_at(parts, 2)), F.lit("")).alias(value_name),
        F.when(id_ok, last.try_cast("bigint")).alias("id"),
    )


def read_legacy_csv(lines: DataFrame, kind: str) -> DataFrame:
    """Legacy export lines (a ``value`` text column) as typed flat rows."""
    return parse_legacy_lines(lines, kind)


def flat_schema(kind: str) -> T.StructType:
    return schemas.TABLES[kind]
