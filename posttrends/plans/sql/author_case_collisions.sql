-- Author names occurring in two or more letter cases.
SELECT lower(screen_name) AS name_lower, list_sort(list(DISTINCT screen_name)) AS variants, count(*) AS posts
FROM post_authors WHERE screen_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT screen_name) >= 2
