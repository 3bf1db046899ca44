WITH posts AS (
    SELECT s.id, s.title, s.author.name AS author, s.subreddit.display_name AS subreddit,
           s.score, s.num_comments, s.created_utc, s.over_18, s.fetched_at
    FROM submissions s
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.fetched_at DESC) = 1
),
m AS (SELECT DISTINCT author, subreddit FROM posts WHERE author IS NOT NULL AND subreddit IS NOT NULL),
sizes AS (SELECT subreddit, count(*) AS n FROM m GROUP BY subreddit)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS n_shared,
       count(*) / (sa.n + sb.n - count(*)) AS jaccard
FROM m a JOIN m b ON a.author = b.author AND a.subreddit < b.subreddit
JOIN sizes sa ON sa.subreddit = a.subreddit JOIN sizes sb ON sb.subreddit = b.subreddit
GROUP BY a.subreddit, b.subreddit, sa.n, sb.n
