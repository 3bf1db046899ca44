SELECT _id, id, title, author, subreddit, score, num_comments,
       coalesce(processing_time, time_stamp) AS processing_time,
       CAST(coalesce(processing_time, time_stamp) AT TIME ZONE 'UTC' AS DATE) AS day
FROM stored_posts
