-- Token rows per UTC hour by watch term, unmatched tokens under null.
WITH l AS (
  SELECT t.ts, (SELECT arg_min(w.term, w.priority) FROM watch_terms w WHERE contains(t.token, w.term)) AS term
  FROM post_tokens t
)
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, term, count(*) AS n
FROM l WHERE ts IS NOT NULL GROUP BY ALL
