-- The 20 largest keyword groups per UTC hour, the '' stop-word bucket competing.
WITH sw AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words), k AS (
  SELECT t.ts,
         CASE WHEN t.token IS NULL THEN ''
              ELSE array_to_string(list_filter(string_split_regex(t.token, '\s+'),
                   lambda x: x <> '' AND NOT list_contains(sw.words, lower(x))), '|') END AS keyword
  FROM post_tokens t CROSS JOIN sw
), c AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, keyword, count(*) AS n
  FROM k WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, keyword ASC NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT hour, keyword, n, rank FROM r WHERE rank <= 20
