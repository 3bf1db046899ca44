SELECT subreddit.display_name AS subreddit, count(DISTINCT id) AS n_posts
FROM submissions WHERE subreddit.display_name IS NOT NULL GROUP BY 1
