-- Watch-term token counts per UTC hour, all groups, ranked; null term first on ties.
WITH l AS (
  SELECT t.ts, (SELECT arg_min(w.term, w.priority) FROM watch_terms w WHERE contains(t.token, w.term)) AS term
  FROM post_tokens t
), c AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, term, count(*) AS n
  FROM l WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT hour, term, n,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, term ASC NULLS FIRST) AS INTEGER) AS rank
FROM c
