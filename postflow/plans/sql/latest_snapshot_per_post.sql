WITH posts AS (
    SELECT s.id, s.title, s.author.name AS author, s.subreddit.display_name AS subreddit,
           s.score, s.num_comments, s.created_utc, s.over_18, s.fetched_at
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
)
SELECT p.id, p.title, p.author, p.subreddit, p.score, p.num_comments, p.created_utc, p.over_18, p.fetched_at,
       n.n_snapshots
FROM posts p
JOIN (SELECT id, count(DISTINCT fetched_at) AS n_snapshots FROM submissions GROUP BY id) n USING (id)
