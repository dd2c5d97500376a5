-- Each hashtag's hourly count beside its count in the previous hour.
WITH c AS (
  SELECT floor(epoch_us(ts) / 3600000000) AS h, hashtag, count(*) AS n
  FROM post_hashtags WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT to_timestamp(a.h * 3600) AS hour, a.hashtag, a.n, coalesce(b.n, 0) AS prev_n, a.n - coalesce(b.n, 0) AS change
FROM c a LEFT JOIN c b ON b.hashtag = a.hashtag AND b.h = a.h - 1
