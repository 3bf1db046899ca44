WITH posts AS (
    SELECT s.id, s.author.name AS author, s.subreddit.display_name AS subreddit, s.created_utc
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
),
seq AS (
    SELECT author, subreddit, lag(subreddit) OVER (PARTITION BY author ORDER BY created_utc, id) AS prev
    FROM posts WHERE author IS NOT NULL AND subreddit IS NOT NULL
)
SELECT author, count(*) AS n_posts, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> subreddit) AS n_switches,
       count(DISTINCT subreddit) AS n_subreddits
FROM seq GROUP BY author
