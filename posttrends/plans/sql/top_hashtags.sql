-- The 10 most used hashtags per UTC hour; ties by hashtag ascending.
WITH c AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, hashtag, count(*) AS n
  FROM post_hashtags WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, hashtag ASC NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT hour, hashtag, n, rank FROM r WHERE rank <= 10
