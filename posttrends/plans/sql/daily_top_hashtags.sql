-- The 10 most used hashtags per UTC day.
WITH c AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day, hashtag, count(*) AS n
  FROM post_hashtags WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag ASC NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT day, hashtag, n, rank FROM r WHERE rank <= 10
