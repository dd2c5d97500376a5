-- The 100 most frequent raw tokens per UTC hour, stop words kept, null a group of its own.
WITH c AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, token, count(*) AS n
  FROM post_tokens WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, token ASC NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT hour, token, n, rank FROM r WHERE rank <= 100
