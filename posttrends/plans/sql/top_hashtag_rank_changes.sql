-- Each hour's top-10 hashtags with their rank in the previous hour's top 10.
WITH c AS (
  SELECT floor(epoch_us(ts) / 3600000000) AS h, hashtag, count(*) AS n
  FROM post_hashtags WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY h ORDER BY n DESC, hashtag ASC NULLS FIRST) AS INTEGER) AS rank FROM c
), t AS (SELECT * FROM r WHERE rank <= 10)
SELECT to_timestamp(a.h * 3600) AS hour, a.hashtag, a.rank, b.rank AS prev_rank, b.rank - a.rank AS moved
FROM t a LEFT JOIN t b ON b.hashtag = a.hashtag AND b.h = a.h - 1
