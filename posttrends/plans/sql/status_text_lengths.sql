-- Per hour (null when ts is null): rows, broken rows, longest and total text length.
SELECT CASE WHEN ts IS NULL THEN NULL ELSE to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) END AS hour,
       count(*) AS rows, count(*) FILTER (WHERE ts IS NULL OR id IS NULL) AS broken,
       max(length(text)) AS max_chars, coalesce(sum(length(text)), 0)::BIGINT AS total_chars
FROM post_statuses GROUP BY 1
