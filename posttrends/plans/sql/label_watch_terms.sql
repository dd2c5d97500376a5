-- Each token row with the lowest-priority watch term it contains.
SELECT t.ts, t.id, t.token,
       (SELECT arg_min(w.term, w.priority) FROM watch_terms w WHERE contains(t.token, w.term)) AS term
FROM post_tokens t
