-- Every raw line with its ingest hour, unchanged.
SELECT to_timestamp(floor(epoch_us(received_at) / 3600000000) * 3600) AS ingest_hour, line_id, value
FROM feed_lines
