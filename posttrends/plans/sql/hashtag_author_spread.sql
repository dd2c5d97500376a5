-- Each hour's top-10 hashtags with the distinct authors of the posts carrying them.
WITH c AS (
  SELECT floor(epoch_us(ts) / 3600000000) AS h, hashtag, count(*) AS n
  FROM post_hashtags WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY h ORDER BY n DESC, hashtag ASC NULLS FIRST) AS INTEGER) AS rank FROM c
), t AS (SELECT * FROM r WHERE rank <= 10),
s AS (
  SELECT floor(epoch_us(g.ts) / 3600000000) AS h, g.hashtag, count(DISTINCT a.screen_name) AS authors
  FROM post_hashtags g JOIN post_authors a ON a.id = g.id
  WHERE g.ts IS NOT NULL GROUP BY ALL
)
SELECT to_timestamp(t.h * 3600) AS hour, t.hashtag, t.n, t.rank, coalesce(s.authors, 0) AS authors
FROM t LEFT JOIN s ON s.h = t.h AND s.hashtag = t.hashtag
