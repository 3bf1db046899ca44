SELECT id, title, author.name AS author, score, num_comments, subreddit.display_name AS subreddit, fetched_at
FROM submissions
