"""Named SQL views over the flat tables and the hourly reports as plain SQL.

``register_views`` exposes the tables under their own names; the report
statements below take bound parameters (``:first_hour``, ``:last_hour`` as
hour starts, both included) so analysts can run any span without editing SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.functions.time import utc
from posttrends.operators.terms import ordered_terms, stop_word_list
from posttrends.plans.hourly import BACKFILL_FIRST_HOUR, BACKFILL_LAST_HOUR
from posttrends.sources.tables import read_table

VIEW_TABLES = ("post_hashtags", "post_authors", "post_tokens", "watch_terms", "stop_words")

_HOUR = "timestamp_micros(floor(unix_micros(ts) / 3600000000) * 3600000000)"
_SPAN = "ts >= :first_hour AND ts < :last_hour + INTERVAL 1 HOUR"

# Top hashtags per hour of the span: occurrences, ties by hashtag ascending.
TOP_HASHTAGS_SQL = f"""
SELECT hour, hashtag, n, rank FROM (
  SELECT hour, hashtag, n,
         CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, hashtag ASC) AS INT) AS rank
  FROM (SELECT {_HOUR} AS hour, hashtag, count(*) AS n FROM post_hashtags WHERE {_SPAN} GROUP BY 1, 2))
WHERE rank <= :k
"""

# Most active authors per hour of the span, case-sensitive names.
TOP_USERS_SQL = f"""
SELECT hour, screen_name, n, rank FROM (
  SELECT hour, screen_name, n,
         CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, screen_name ASC) AS INT) AS rank
  FROM (SELECT {_HOUR} AS hour, screen_name, count(*) AS n FROM post_authors WHERE {_SPAN} GROUP BY 1, 2))
WHERE rank <= :k
"""

_TOKEN_COUNTS = f"SELECT {_HOUR} AS hour, token, count(*) AS n FROM post_tokens WHERE {_SPAN} GROUP BY 1, 2"

# Watch-term token counts per hour. ``:terms`` holds the watch terms in order of
# priority; the first one that a token contains wins.
TERM_OCCURRENCES_SQL = f"""
SELECT hour, term, n,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, term ASC NULLS FIRST) AS INT) AS rank
FROM (SELECT hour, try_element_at(filter(:terms, t -> contains(token, t)), 1) AS term, sum(n) AS n
      FROM ({_TOKEN_COUNTS}) GROUP BY 1, 2)
"""

# Top keywords per hour after removal of the stop words in ``:stops``, which fall into ''.
TOP_KEYWORDS_SQL = f"""
SELECT hour, keyword, n, rank FROM (
  SELECT hour, keyword, n,
         CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, keyword ASC) AS INT) AS rank
  FROM (SELECT hour, coalesce(array_join(filter(split(token, '\\\\s+'),
                 p -> p != '' AND NOT array_contains(:stops, lower(p))), '|'), '') AS keyword, sum(n) AS n
        FROM ({_TOKEN_COUNTS}) GROUP BY 1, 2))
WHERE rank <= :k
"""

REPORT_SQL = {
    "hashtags": (TOP_HASHTAGS_SQL, 10),
    "users": (TOP_USERS_SQL, 10),
    "terms": (TERM_OCCURRENCES_SQL, None),
    "keywords": (TOP_KEYWORDS_SQL, 20),
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the flat tables and lookup lists as temporary views."""
    for name in VIEW_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(VIEW_TABLES)


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(value) for value in values])


def run_report_sql(spark: SparkSession, report: str, first_hour, last_hour, k: int | None = None) -> DataFrame:
    """Run one report statement over the registered views for a span of hours."""
    sql, default_k = REPORT_SQL[report]
    args = {"first_hour": utc(first_hour), "last_hour": utc(last_hour)}
    if default_k is not None:
        args["k"] = k if k is not None else default_k
    if report == "terms":
        args["terms"] = _texts(ordered_terms(spark.table("watch_terms")))
    if report == "keywords":
        args["stops"] = _texts(["", *stop_word_list(spark.table("stop_words"))])
    return spark.sql(sql, args=args)


def report_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reports for the backfill span, computed through SQL views:
    ``report, hour, key, n, rank``."""
    register_views(spark, data_dir)
    parts = []
    for report, key in (("hashtags", "hashtag"), ("users", "screen_name"), ("terms", "term"),
                        ("keywords", "keyword")):
        df = run_report_sql(spark, report, BACKFILL_FIRST_HOUR, BACKFILL_LAST_HOUR)
        parts.append(df.selectExpr(f"'{report}' AS report", "hour", f"CAST({key} AS STRING) AS key",
                                   "CAST(n AS BIGINT) AS n", "rank"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
