SELECT subreddit.display_name AS subreddit, count(*) AS n_rows, count(DISTINCT id) AS n_posts
FROM submissions
WHERE subreddit.display_name IS NOT NULL
  AND lower(subreddit.display_name) NOT IN (SELECT lower(display_name) FROM subreddits)
GROUP BY 1
