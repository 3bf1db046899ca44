WITH posts AS (
    SELECT s.id, s.title, s.author.name AS author, s.subreddit.display_name AS subreddit,
           s.score, s.num_comments, s.created_utc, s.over_18, s.fetched_at
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
),
daily AS (
    SELECT subreddit, CAST(created_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_posts
    FROM posts WHERE subreddit IS NOT NULL GROUP BY ALL
)
SELECT subreddit, day, n_posts, sum(n_posts) OVER (PARTITION BY subreddit ORDER BY day) AS cumulative_posts
FROM daily
