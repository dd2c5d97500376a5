-- The 10 most active authors per UTC hour; ties by name ascending.
WITH c AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, screen_name, count(*) AS n
  FROM post_authors WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, screen_name ASC NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT hour, screen_name, n, rank FROM r WHERE rank <= 10
