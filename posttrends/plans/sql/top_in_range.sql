-- Top 10 hashtags of the week [2026-03-16, 2026-03-23) UTC.
WITH c AS (
  SELECT hashtag, count(*) AS n FROM post_hashtags
  WHERE ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-23 00:00:00+00'
  GROUP BY ALL
), r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, hashtag ASC NULLS FIRST) AS INTEGER) AS rank FROM c)
SELECT hashtag, n, rank FROM r WHERE rank <= 10
