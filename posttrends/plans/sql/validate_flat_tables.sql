-- Invalid rows per flat table and first failing check.
WITH r AS (
  SELECT 'post_authors' AS "table", CASE WHEN ts IS NULL THEN 'null_ts' WHEN id IS NULL THEN 'null_id' WHEN screen_name IS NULL THEN 'null_value' END AS reason FROM post_authors
  UNION ALL
  SELECT 'post_hashtags', CASE WHEN ts IS NULL THEN 'null_ts' WHEN id IS NULL THEN 'null_id' WHEN hashtag IS NULL THEN 'null_value' END FROM post_hashtags
  UNION ALL
  SELECT 'post_tokens', CASE WHEN ts IS NULL THEN 'null_ts' WHEN id IS NULL THEN 'null_id' WHEN token IS NULL THEN 'null_value' END FROM post_tokens
  UNION ALL
  SELECT 'post_statuses', CASE WHEN ts IS NULL THEN 'null_ts' WHEN id IS NULL THEN 'null_id' WHEN text IS NULL THEN 'null_value' END FROM post_statuses
)
SELECT "table", reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
