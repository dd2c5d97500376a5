-- One line per hour with author rows: posts, authors, hashtag, token and stop-word token rows.
WITH sw AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words),
a AS (
  SELECT floor(epoch_us(ts) / 3600000000) AS h, count(*) AS author_rows, count(DISTINCT id) AS posts,
         count(DISTINCT screen_name) AS authors
  FROM post_authors WHERE ts IS NOT NULL GROUP BY 1
),
g AS (SELECT floor(epoch_us(ts) / 3600000000) AS h, count(*) AS hashtag_rows FROM post_hashtags WHERE ts IS NOT NULL GROUP BY 1),
k AS (
  SELECT floor(epoch_us(t.ts) / 3600000000) AS h,
         CASE WHEN t.token IS NULL THEN ''
              ELSE array_to_string(list_filter(string_split_regex(t.token, '\s+'),
                   lambda x: x <> '' AND NOT list_contains(sw.words, lower(x))), '|') END AS keyword
  FROM post_tokens t CROSS JOIN sw WHERE t.ts IS NOT NULL
),
t AS (SELECT h, count(*) AS token_rows, count(*) FILTER (WHERE keyword = '') AS stop_tokens FROM k GROUP BY 1)
SELECT to_timestamp(a.h * 3600) AS hour, a.author_rows, a.posts, a.authors,
       coalesce(g.hashtag_rows, 0) AS hashtag_rows, coalesce(t.token_rows, 0) AS token_rows,
       coalesce(t.stop_tokens, 0) AS stop_tokens
FROM a LEFT JOIN g ON g.h = a.h LEFT JOIN t ON t.h = a.h
