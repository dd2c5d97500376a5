-- Per hashtag: first hour, rows in it, total rows and distinct hours.
WITH c AS (
  SELECT floor(epoch_us(ts) / 3600000000) AS h, hashtag, count(*) AS n
  FROM post_hashtags WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT hashtag, to_timestamp(min(h) * 3600) AS first_hour, arg_min(n, h) AS first_n,
       sum(n)::BIGINT AS total, count(*) AS hours
FROM c GROUP BY hashtag
