-- Hours between the first and last post hour without any post.
WITH p AS (SELECT DISTINCT floor(epoch_us(ts) / 3600000000) AS h FROM post_authors WHERE ts IS NOT NULL),
b AS (SELECT min(h) AS lo, max(h) AS hi FROM p),
s AS (SELECT unnest(range(CAST(lo AS BIGINT), CAST(hi AS BIGINT) + 1)) AS h FROM b WHERE lo IS NOT NULL)
SELECT to_timestamp(s.h * 3600) AS hour FROM s WHERE s.h NOT IN (SELECT h FROM p)
