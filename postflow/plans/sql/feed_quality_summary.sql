WITH whole AS (SELECT subreddit.display_name AS subreddit, count(*) AS n_distinct
               FROM (SELECT DISTINCT * FROM submissions) GROUP BY 1)
SELECT s.subreddit.display_name AS subreddit, count(*) AS n_rows, count(DISTINCT s.id) AS n_posts,
       count(*) - any_value(w.n_distinct) AS n_repeats,
       count(*) FILTER (WHERE s.author IS NULL OR s.author.name IS NULL) AS n_no_author,
       count(*) FILTER (WHERE s.fetched_at > s.created_utc + INTERVAL 24 HOUR) AS n_refetched
FROM submissions s LEFT JOIN whole w ON w.subreddit IS NOT DISTINCT FROM s.subreddit.display_name
GROUP BY s.subreddit.display_name
