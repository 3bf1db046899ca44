WITH posts AS (
    SELECT s.id, s.title, s.author.name AS author, s.subreddit.display_name AS subreddit,
           s.score, s.num_comments, s.created_utc, s.over_18, s.fetched_at
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
)
SELECT p.id, p.subreddit, p.score, p.num_comments, p.over_18, k.subscribers, k.over18 AS community_over18
FROM posts p LEFT JOIN subreddits k ON k.display_name = p.subreddit
