"""Old text exports, written line by line without quoting.

Author, hashtag and keyword files hold one ``time,value,id`` record a line; a
value may hold commas. Status files separate by tabs, and a text may hold tabs
and line breaks, so a record runs from a line that begins with a time and a tab
to the line before the next such one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("user", "hashtag", "keywords", "status")
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
TIME_LENGTH = 19
CHUNK = 100_000  # lines of a file that are looked through together


def _time(line: Column) -> Column:
    """The time that a line begins with; null if it is none."""
    text = F.when(line.rlike(TIME), F.substring(line, 1, TIME_LENGTH))
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def _id(record: Column, separator: str) -> Column:
    """The number after the last separator; null if there is none."""
    last = F.substring_index(record, separator, -1)
    return F.when(last.rlike(r"^[0-9]+\z") & (F.length(last) < F.length(record)), last.try_cast("bigint"))


def _between(record: Column, separator: str) -> Column:
    """How many characters lie between a record's time and its id, separators left out."""
    return F.length(record) - F.length(F.substring_index(record, separator, -1)) - TIME_LENGTH - 2


def _begins(line: Column, separator: str) -> Column:
    """The line begins with a time and a separator."""
    return F.coalesce((F.substring(line, TIME_LENGTH + 1, 1) == separator) & _time(line).isNotNull(), F.lit(False))


def with_record_start(lines: DataFrame) -> DataFrame:
    """Status lines with ``start``: the ``line_id`` at which their record begins,
    null for lines before a file's first record.

    Files are looked through in chunks of line numbers, and one row per chunk
    carries the last start on, so that a large file is not one task.
    """
    marked = (lines.withColumn("_begins", F.when(_begins(F.col("value"), "\t"), F.col("line_id")))
              .withColumn("_chunk", F.floor(F.col("line_id") / CHUNK)))
    chunks = marked.groupBy("export_file", "_chunk").agg(F.max("_begins").alias("_last"))
    earlier = Window.partitionBy("export_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("export_file", "_chunk", F.max("_last").over(earlier).alias("_before"))
    within = Window.partitionBy("export_file", "_chunk").orderBy("line_id").rowsBetween(Window.unboundedPreceding, 0)
    return (marked.withColumn("_within", F.max("_begins").over(within)).join(chunks, ["export_file", "_chunk"])
            .withColumn("start", F.coalesce("_within", "_before")).drop("_begins", "_chunk", "_within", "_before"))


def status_records(lines: DataFrame) -> DataFrame:
    """``export_file, line_id, value, whole``: the lines of each record that ends in
    an id joined to one value (``whole``), all other lines one by one."""
    placed = with_record_start(lines)
    last = placed.where("start is not null").groupBy("export_file", "start").agg(F.max(F.struct("line_id", "value")).alias("last"))
    end = F.col("last.value")
    # A record of one line needs two separators; in a longer one the first and the last line hold one each.
    whole = _id(end, "\t").isNotNull() & ((F.col("last.line_id") > F.col("start")) | (_between(end, "\t") >= 0))
    placed = (placed.join(last.select("export_file", "start", whole.alias("whole")), ["export_file", "start"], "left")
              .withColumn("whole", F.coalesce("whole", F.lit(False))))
    ordered = F.array_sort(F.collect_list(F.struct("line_id", "value")))
    return (placed.groupBy("export_file", F.when(F.col("whole"), F.col("start")).otherwise(F.col("line_id")).alias("record"), "whole")
            .agg(F.array_join(F.transform(ordered, lambda line: line["value"]), "\n").alias("value"))
            .select("export_file", F.col("record").alias("line_id"), "value", "whole"))


def legacy_records(lines: DataFrame) -> DataFrame:
    """``export_file, line_id, kind, ts, value, id`` of every record in exports
    (``export_file, line_id, value``). Lines that belong to no readable record
    have no ``id`` and keep their text. Files of other kinds are left out."""
    kind = F.regexp_extract("export_file", f"_({'|'.join(KINDS)})\\.csv\\z", 1)
    lines = lines.select("export_file", "line_id", "value", kind.alias("kind")).where("kind != ''")

    def read(records: DataFrame, separator: str, whole: Column) -> DataFrame:
        text = F.col("value")
        good = whole & _begins(text, separator) & _id(text, separator).isNotNull() & (_between(text, separator) >= 0)
        value = F.substring(text, F.lit(TIME_LENGTH + 2), _between(text, separator))
        return records.select("export_file", "line_id", "kind", F.when(good, _time(text)).alias("ts"),
                              F.when(good, value).otherwise(text).alias("value"), F.when(good, _id(text, separator)).alias("id"))

    statuses = status_records(lines.where("kind = 'status'").drop("kind")).withColumn("kind", F.lit("status"))
    return read(lines.where("kind != 'status'"), ",", F.lit(True)).union(read(statuses, "\t", F.col("whole")))
