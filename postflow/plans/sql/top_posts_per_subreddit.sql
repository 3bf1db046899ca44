WITH posts AS (
    SELECT s.id, s.title, s.author.name AS author, s.subreddit.display_name AS subreddit,
           s.score, s.num_comments, s.created_utc, s.over_18, s.fetched_at
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
)
SELECT subreddit, rank, id, title, author, score, num_comments FROM (
    SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC NULLS LAST, id ASC) AS rank
    FROM posts WHERE subreddit IS NOT NULL
) WHERE rank <= 10
