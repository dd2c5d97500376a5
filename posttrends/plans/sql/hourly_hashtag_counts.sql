-- Hashtag occurrences per UTC hour [h, h+1).
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, hashtag, count(*) AS n
FROM post_hashtags
WHERE ts IS NOT NULL
GROUP BY ALL
