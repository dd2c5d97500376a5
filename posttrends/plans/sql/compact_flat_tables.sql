-- Rows per flat table and UTC hour (null hour for rows without ts), duplicates kept.
WITH r AS (
  SELECT 'post_authors' AS "table", ts FROM post_authors
  UNION ALL SELECT 'post_hashtags', ts FROM post_hashtags
  UNION ALL SELECT 'post_tokens', ts FROM post_tokens
  UNION ALL SELECT 'post_statuses', ts FROM post_statuses
)
SELECT "table", CASE WHEN ts IS NULL THEN NULL ELSE to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) END AS hour,
       count(*) AS rows
FROM r GROUP BY ALL
