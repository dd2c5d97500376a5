-- Posts per case-sensitive author name per UTC hour.
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, screen_name, count(*) AS n
FROM post_authors
WHERE ts IS NOT NULL
GROUP BY ALL
