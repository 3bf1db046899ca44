WITH done AS (
  SELECT partition, max(end_offset) AS committed_offset FROM ingest_offsets WHERE topic = 'reddit' AND committed GROUP BY ALL)
SELECT p.partition, p."offset", p.id, p.title, p.author, p.subreddit, p.score, p.num_comments
FROM parsed_messages p JOIN done d USING (partition)
WHERE p.topic = 'reddit' AND p."offset" < d.committed_offset AND p.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_posts s WHERE s.id = p.id)
