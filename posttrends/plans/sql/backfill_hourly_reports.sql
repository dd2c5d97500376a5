-- The four hourly reports for hours 2026-03-10 00:00 .. 2026-03-12 23:00 UTC, hour h = [h, h+1).
WITH sw AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words),
hb AS (SELECT epoch_us(TIMESTAMPTZ '2026-03-10 00:00:00+00') / 3600000000 AS lo,
              epoch_us(TIMESTAMPTZ '2026-03-12 23:00:00+00') / 3600000000 AS hi),
tg AS (SELECT floor(epoch_us(ts) / 3600000000) AS h, hashtag AS key FROM post_hashtags WHERE ts IS NOT NULL),
us AS (SELECT floor(epoch_us(ts) / 3600000000) AS h, screen_name AS key FROM post_authors WHERE ts IS NOT NULL),
tk AS (SELECT floor(epoch_us(ts) / 3600000000) AS h, token FROM post_tokens WHERE ts IS NOT NULL),
tm AS (SELECT h, (SELECT arg_min(w.term, w.priority) FROM watch_terms w WHERE contains(tk.token, w.term)) AS key FROM tk),
kw AS (SELECT h, CASE WHEN token IS NULL THEN ''
                      ELSE array_to_string(list_filter(string_split_regex(token, '\s+'),
                           lambda x: x <> '' AND NOT list_contains(sw.words, lower(x))), '|') END AS key
       FROM tk CROSS JOIN sw),
c AS (
  SELECT 'hashtags' AS report, h, key, count(*) AS n FROM tg GROUP BY ALL
  UNION ALL SELECT 'users', h, key, count(*) FROM us GROUP BY ALL
  UNION ALL SELECT 'terms', h, key, count(*) FROM tm GROUP BY ALL
  UNION ALL SELECT 'keywords', h, key, count(*) FROM kw GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY report, h ORDER BY n DESC, key ASC NULLS FIRST) AS INTEGER) AS rank
      FROM c, hb WHERE c.h BETWEEN hb.lo AND hb.hi)
SELECT report, to_timestamp(h * 3600) AS hour, key, n, rank FROM r
WHERE rank <= CASE report WHEN 'hashtags' THEN 10 WHEN 'users' THEN 10 WHEN 'keywords' THEN 20 ELSE 2147483647 END
