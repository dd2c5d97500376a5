-- Hashtag occurrences per hour (h, h+1]: a row exactly on the hour belongs to the hour before.
SELECT to_timestamp(floor((epoch_us(ts) - 1) / 3600000000) * 3600) AS hour, hashtag, count(*) AS n
FROM post_hashtags
WHERE ts IS NOT NULL
GROUP BY ALL
