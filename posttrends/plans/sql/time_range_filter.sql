-- Hashtag rows with ts in [2026-03-10 08:00, 2026-03-10 14:00) UTC.
SELECT ts, hashtag, id FROM post_hashtags
WHERE ts >= TIMESTAMPTZ '2026-03-10 08:00:00+00' AND ts < TIMESTAMPTZ '2026-03-10 14:00:00+00'
