-- Per hour: token rows, stop-word token rows and their share.
WITH sw AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words),
k AS (
  SELECT floor(epoch_us(t.ts) / 3600000000) AS h,
         CASE WHEN t.token IS NULL THEN ''
              ELSE array_to_string(list_filter(string_split_regex(t.token, '\s+'),
                   lambda x: x <> '' AND NOT list_contains(sw.words, lower(x))), '|') END AS keyword
  FROM post_tokens t CROSS JOIN sw WHERE t.ts IS NOT NULL
)
SELECT to_timestamp(h * 3600) AS hour, count(*) AS tokens, count(*) FILTER (WHERE keyword = '') AS stop_tokens,
       (count(*) FILTER (WHERE keyword = '')) / count(*) AS share
FROM k GROUP BY h
