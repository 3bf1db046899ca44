SELECT _id, id, title, author, subreddit, score, num_comments, coalesce(processing_time, time_stamp) AS processing_time
FROM stored_posts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(processing_time, time_stamp) DESC, _id DESC) = 1
