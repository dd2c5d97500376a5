-- Each token row with its keyword: pieces that are not stop words, joined by '|'.
WITH sw AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words)
SELECT t.ts, t.id, t.token,
       CASE WHEN t.token IS NULL THEN ''
            ELSE array_to_string(list_filter(string_split_regex(t.token, '\s+'),
                 lambda x: x <> '' AND NOT list_contains(sw.words, lower(x))), '|') END AS keyword
FROM post_tokens t CROSS JOIN sw
