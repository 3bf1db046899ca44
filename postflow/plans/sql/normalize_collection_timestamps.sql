SELECT _id, id, title, author, subreddit, score, num_comments,
       coalesce(processing_time, time_stamp) AS processing_time, processing_time IS NULL AS legacy
FROM stored_posts
