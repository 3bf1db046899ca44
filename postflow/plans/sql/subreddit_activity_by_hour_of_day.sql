WITH posts AS (
    SELECT s.id, s.subreddit.display_name AS subreddit, s.score, s.created_utc
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
)
SELECT subreddit, CAST(hour(created_utc AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       count(*) AS n_posts, avg(score) AS avg_score
FROM posts WHERE subreddit IS NOT NULL GROUP BY ALL
