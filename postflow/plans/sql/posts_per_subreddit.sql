WITH posts AS (
    SELECT s.id, s.title, s.author.name AS author, s.subreddit.display_name AS subreddit,
           s.score, s.num_comments, s.created_utc, s.over_18, s.fetched_at
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
)
SELECT subreddit, count(*) AS n_posts, count(DISTINCT author) AS n_authors,
       count(*) FILTER (WHERE over_18) AS n_over_18
FROM posts GROUP BY subreddit
