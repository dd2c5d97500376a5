WITH u AS (SELECT DISTINCT id, hashtag FROM post_hashtags),
s AS (SELECT hashtag, count(*) AS posts FROM u GROUP BY hashtag),
p AS (SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts
      FROM u a JOIN u b ON a.id = b.id AND a.hashtag < b.hashtag GROUP BY ALL)
SELECT hashtag_a, hashtag_b, p.posts, x.posts AS posts_a, y.posts AS posts_b,
       p.posts / (x.posts + y.posts - p.posts) AS overlap
FROM p JOIN s x ON x.hashtag = hashtag_a JOIN s y ON y.hashtag = hashtag_b
