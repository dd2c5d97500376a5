"""Decode raw collector lines into posts and classify every line.

A raw line is one JSON object: a post, a delete or limit notice, a warning,
or junk (cut-off objects, blank lines). Decoding uses ``from_json`` with a
declared schema that names only the fields the jobs read, so the parser skips
the rest of each object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends import schemas
from posttrends.functions.text import decode_entities

POST_KINDS = ("post", "delete", "limit", "other", "malformed", "blank")

_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN, "allowSingleQuotes": "false"}

# The characters the regex class \s matches: space, tab, line feed, vertical
# tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# 'Mon Mar 02 00:00:00 +0000 2026': weekday, month, day, time, offset, year.
CREATED_AT_FORM = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"


def text_lines(lines: DataFrame) -> DataFrame:
    """Feed lines (``line_id, archive_file, received_at, value``) from text files
    read as a batch or a stream.

    ``archive_file`` is the path of the file, ``received_at`` the time it was last
    written; text files number no lines, so ``line_id`` is null.
    """
    return lines.select(F.lit(None).cast("bigint").alias("line_id"), F.col("_metadata.file_path").alias("archive_file"),
                        F.col("_metadata.file_modification_time").alias("received_at"), "value")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the collector's UTF-8 text files below a folder."""
    return text_lines(spark.read.option("recursiveFileLookup", "true").text(path))


def created_at_ts(created_at: Column) -> Column:
    """Parse the post time format to a UTC timestamp (null when it does not fit).

    The weekday is checked for shape and then cut off, since the pattern
    parser refuses day-of-week fields.
    """
    parsed = F.try_to_timestamp(F.substring(created_at, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(created_at.rlike(CREATED_AT_FORM), parsed)


def is_object_text(value: Column) -> Column:
    """The line, without surrounding white space, is one value from '{' to '}'.

    ``from_json`` accepts trailing text, also a second object, after a complete
    object; this rejects it.
    """
    trimmed = F.btrim(value, F.lit(WHITE_SPACE))
    single = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(trimmed.startswith(F.lit("{")) & trimmed.endswith(F.lit("}")) & single, F.lit(False))


def _decoded(value: Column) -> Column:
    return F.from_json(value, schemas.RAW_POST, _PERMISSIVE)


def post_fields(feed: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded post fields and an ``is_post`` flag to every line."""
    j = F.col("_j")
    text = F.coalesce(j["extended_tweet"]["full_text"], j["full_text"], j["text"])
    # Exploding an array of one keeps the decoded value in a column of its own;
    # otherwise the optimizer would repeat the decoding in the filter.
    return (feed.withColumn("_j", F.explode(F.array(_decoded(F.col(value)))))
            .withColumn("_object", is_object_text(F.col(value)))
            .withColumn("id", j["id"])
            .withColumn("ts", created_at_ts(j["created_at"]))
            .withColumn("screen_name", j["user"]["screen_name"])
            .withColumn("text", decode_entities(text))
            .withColumn("is_post", F.col("_object") & j[schemas.CORRUPT_COLUMN].isNull()
                        & F.col("id").isNotNull() & F.col("ts").isNotNull()
                        & F.col("screen_name").isNotNull())
            .withColumn("_corrupt", j[schemas.CORRUPT_COLUMN])
            .drop("_j", "_object"))


def parse_posts(feed: DataFrame) -> DataFrame:
    """Posts of a feed: ``line_id, id, ts, screen_name, text`` (plus any extra
    feed columns such as ``received_at``), one row per post line.

    Deletes, limits, warnings, objects without an author or a readable time,
    and undecodable or blank lines give no row. Repeated lines all count.
    ``text`` is the extended text if present, else ``full_text``, else ``text``,
    with HTML entities decoded; it is null if the post has none.
    """
    cols = [c for c in feed.columns if c != "value"]
    return (post_fields(feed)
            .where("is_post")
            .select(*cols, "id", "ts", "screen_name", "text"))


def line_kind(value: Column, is_post: Column, corrupt: Column) -> Column:
    """Kind of a raw line given its decoded post fields.

    'blank' if empty or white space; 'malformed' if not one JSON object;
    'post'; 'delete' or 'limit' by top-level key; else 'other'. The extra
    parses run only on the few lines that are not posts.
    """
    syntax_bad = F.from_json(value, schemas.RAW_SYNTAX, _PERMISSIVE)[schemas.CORRUPT_COLUMN].isNotNull()
    not_object = ~is_object_text(value)
    keys = F.json_object_keys(value)
    return (F.when(value.isNull() | value.rlike(r"^\s*$"), F.lit("blank"))
            .when(is_post, F.lit("post"))
            .when(not_object, F.lit("malformed"))
            .when(corrupt.isNotNull() & syntax_bad, F.lit("malformed"))
            .when(F.array_contains(keys, "delete"), F.lit("delete"))
            .when(F.array_contains(keys, "limit"), F.lit("limit"))
            .otherwise(F.lit("other")))


def classify_lines(feed: DataFrame) -> DataFrame:
    """Every feed column plus ``kind`` and the decoded post fields."""
    decoded = post_fields(feed)
    return decoded.withColumn("kind", line_kind(F.col("value"), F.col("is_post"), F.col("_corrupt")))


def quarantine_lines(feed: DataFrame) -> DataFrame:
    """Lines that cannot be decoded, unchanged, with ``reason`` = their kind."""
    kinds = classify_lines(feed)
    return (kinds.where(F.col("kind").isin("blank", "malformed"))
            .select(*feed.columns, F.col("kind").alias("reason")))


class MalformedFeedError(ValueError):
    """Raised by strict ingestion when a feed holds an undecodable line."""


def parse_posts_strict(feed: DataFrame) -> DataFrame:
    """Posts of a feed, failing the run on the first blank or malformed line.

    Notices are not errors. The check runs as one Spark job over the lines
    (``take(1)`` stops at the first bad one found); no rows are returned or
    written when it fails.
    """
    kinds = classify_lines(feed)
    keep = [c for c in ("line_id", "archive_file") if c in feed.columns]
    bad = kinds.where(F.col("kind").isin("blank", "malformed")).select(*keep, "kind")
    first = bad.limit(1).collect()
    if first:
        row = first[0].asDict()
        where = ", ".join(f"{k}={row[k]}" for k in keep) or "a raw line"
        raise MalformedFeedError(f"undecodable feed line ({row['kind']}) at {where}")
    return parse_posts(feed)
