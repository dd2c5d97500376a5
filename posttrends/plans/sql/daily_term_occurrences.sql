-- Watch-term token counts per UTC day, all groups, ranked with null first on ties.
WITH l AS (
  SELECT t.ts, (SELECT arg_min(w.term, w.priority) FROM watch_terms w WHERE contains(t.token, w.term)) AS term
  FROM post_tokens t
), c AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day, term, count(*) AS n
  FROM l WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT day, term, n, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, term ASC NULLS FIRST) AS INTEGER) AS rank
FROM c
