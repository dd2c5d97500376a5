WITH stops AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words),
kw AS (
  SELECT date_trunc('hour', ts) AS hour,
         array_to_string(list_filter(regexp_split_to_array(token, '\s+'),
                         lambda p: p <> '' AND NOT list_contains(words, lower(p))), '|') AS keyword
  FROM post_tokens, stops WHERE token IS NOT NULL AND ts IS NOT NULL
), c AS (SELECT hour, keyword, count(*) AS n FROM kw WHERE keyword <> '' GROUP BY ALL
), e AS (
  SELECT hour, keyword, n, CAST(sum(n) OVER (PARTITION BY hour) AS DOUBLE)
         * CAST(sum(n) OVER (PARTITION BY keyword) AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) AS expected FROM c
), s AS (SELECT *, round(2 * (n * ln(n / expected) - n + expected), 6) AS score FROM e WHERE n > expected)
SELECT hour, keyword, n, expected, score,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY score DESC, n DESC, keyword) AS INTEGER) AS rank
FROM s WHERE score > 0 QUALIFY rank <= 20
