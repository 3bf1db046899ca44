WITH posts AS (
    SELECT s.id, s.title, s.author.name AS author, s.subreddit.display_name AS subreddit,
           s.score, s.num_comments, s.created_utc, s.over_18, s.fetched_at
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
)
SELECT author, count(*) AS n_posts, count(DISTINCT subreddit) AS n_subreddits,
       min(created_utc) AS first_created, max(created_utc) AS last_created,
       sum(score) AS total_score, sum(num_comments) AS total_comments
FROM posts WHERE author IS NOT NULL GROUP BY author
