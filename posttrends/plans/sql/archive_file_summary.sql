-- Per archive file: lines, posts, bad lines, first and last arrival.
WITH raw AS (
  SELECT line_id, archive_file, received_at, value,
         regexp_matches(value, '^\s*$') AS is_blank,
         CASE WHEN json_valid(value) THEN value END AS obj
  FROM feed_lines
), typed AS (
  SELECT * EXCLUDE (obj), CASE WHEN json_type(obj) = 'OBJECT' THEN obj END AS obj, obj IS NOT NULL AND json_type(obj) = 'OBJECT' AS is_object
  FROM raw
), dec AS (
  SELECT *,
         CASE WHEN is_object AND json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(obj, '$.id') AS BIGINT) END AS id,
         CASE WHEN is_object AND regexp_matches(json_extract_string(obj, '$.created_at'),
                   '^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$')
              THEN try_strptime(substr(json_extract_string(obj, '$.created_at'), 5), '%b %d %H:%M:%S %z %Y') END AS ts,
         CASE WHEN is_object THEN json_extract_string(obj, '$.user.screen_name') END AS screen_name,
         CASE WHEN is_object THEN replace(replace(replace(coalesce(
              json_extract_string(obj, '$.extended_tweet.full_text'),
              json_extract_string(obj, '$.full_text'),
              json_extract_string(obj, '$.text')), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') END AS text
  FROM typed
), lines AS (
  SELECT *,
         CASE WHEN is_blank THEN 'blank'
              WHEN NOT is_object THEN 'malformed'
              WHEN id IS NOT NULL AND ts IS NOT NULL AND screen_name IS NOT NULL THEN 'post'
              WHEN json_exists(obj, '$.delete') THEN 'delete'
              WHEN json_exists(obj, '$.limit') THEN 'limit'
              ELSE 'other' END AS kind
  FROM dec
), posts AS (SELECT * FROM lines WHERE kind = 'post')
SELECT archive_file, count(*) AS lines, count(*) FILTER (WHERE kind = 'post') AS posts,
       count(*) FILTER (WHERE kind IN ('malformed', 'blank')) AS bad_lines,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM lines GROUP BY archive_file
