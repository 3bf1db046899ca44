WITH done AS (
  SELECT partition, max(end_offset) AS committed_offset FROM ingest_offsets WHERE topic = 'reddit' AND committed GROUP BY ALL),
lost AS (
  SELECT p.id, p.title, p.author, p.subreddit, p.score, p.num_comments, NULL::TIMESTAMPTZ AS processing_time, true AS recovered
  FROM parsed_messages p JOIN done USING (partition)
  WHERE topic = 'reddit' AND "offset" < committed_offset AND p.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_posts s WHERE s.id = p.id)
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY p.timestamp DESC, partition DESC, "offset" DESC) = 1),
kept AS (
  SELECT id, title, author, subreddit, score, num_comments, coalesce(processing_time, time_stamp) AS clock, false AS recovered
  FROM stored_posts WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY clock DESC, _id DESC) = 1),
feed AS (
  SELECT id, true AS fed, title, author.name AS author, subreddit.display_name AS subreddit, score, num_comments
  FROM submissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT d.id, if(fed, f.title, d.title) AS title, if(fed, f.author, d.author) AS author, if(fed, f.subreddit, d.subreddit) AS subreddit,
  if(fed, f.score, d.score) AS score, if(fed, f.num_comments, d.num_comments) AS num_comments, d.clock AS processing_time, recovered
FROM (FROM kept UNION ALL FROM lost) d LEFT JOIN feed f ON f.id = d.id
