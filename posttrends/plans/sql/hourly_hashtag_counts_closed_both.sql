-- Hashtag occurrences per hour [h, h+1]: a row exactly on the hour counts in two hours.
WITH hours AS (
  SELECT floor(epoch_us(ts) / 3600000000) AS h, hashtag FROM post_hashtags WHERE ts IS NOT NULL
  UNION ALL
  SELECT epoch_us(ts) / 3600000000 - 1 AS h, hashtag FROM post_hashtags
  WHERE ts IS NOT NULL AND epoch_us(ts) % 3600000000 = 0
)
SELECT to_timestamp(h * 3600) AS hour, hashtag, count(*) AS n FROM hours GROUP BY ALL
