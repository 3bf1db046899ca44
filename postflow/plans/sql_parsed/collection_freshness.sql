WITH t AS (SELECT subreddit, max("timestamp") AS last_message FROM parsed_messages
           WHERE topic = 'reddit' AND subreddit IS NOT NULL GROUP BY subreddit),
d AS (SELECT subreddit, max(coalesce(processing_time, time_stamp)) AS last_stored FROM stored_posts
      WHERE subreddit IS NOT NULL GROUP BY subreddit)
SELECT coalesce(t.subreddit, d.subreddit) AS subreddit, d.last_stored, t.last_message,
       (epoch_us(t.last_message) - epoch_us(d.last_stored)) / 1e6 AS lag_seconds
FROM t FULL OUTER JOIN d ON t.subreddit = d.subreddit
