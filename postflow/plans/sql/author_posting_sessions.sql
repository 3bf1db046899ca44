WITH posts AS (
    SELECT s.id, s.title, s.author.name AS author, s.subreddit.display_name AS subreddit,
           s.score, s.num_comments, s.created_utc, s.over_18, s.fetched_at
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
),
marked AS (
    SELECT author, created_utc,
           CASE WHEN lag(created_utc) OVER w IS NULL
                  OR created_utc - lag(created_utc) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
    FROM posts WHERE author IS NOT NULL
    WINDOW w AS (PARTITION BY author ORDER BY created_utc)
),
numbered AS (
    SELECT author, created_utc,
           sum(is_start) OVER (PARTITION BY author ORDER BY created_utc
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM marked
)
SELECT author, min(created_utc) AS session_start, max(created_utc) AS session_end, count(*) AS n_posts
FROM numbered GROUP BY author, session_no
