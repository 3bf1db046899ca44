WITH newest AS (
  SELECT id, score, num_comments, fetched_at FROM submissions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT s._id, s.id, s.title, s.author, s.subreddit,
       CASE WHEN n.id IS NULL THEN s.score ELSE n.score END AS score,
       CASE WHEN n.id IS NULL THEN s.num_comments ELSE n.num_comments END AS num_comments,
       s.processing_time, s.time_stamp, n.fetched_at AS refreshed_at
FROM stored_posts s LEFT JOIN newest n ON s.id = n.id
