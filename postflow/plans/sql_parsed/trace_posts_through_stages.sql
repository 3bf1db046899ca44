WITH done AS (
  SELECT partition, max(end_offset) AS committed_offset FROM ingest_offsets WHERE topic = 'reddit' AND committed GROUP BY ALL),
feed AS (SELECT id, min(fetched_at) AS first_fetched_at FROM submissions WHERE id IS NOT NULL GROUP BY ALL),
sent AS (SELECT post_id AS id, min(sent_at) AS first_sent_at, count(*) AS n FROM send_log WHERE topic = 'reddit' GROUP BY ALL),
landed AS (
  SELECT id, min(timestamp) AS first_landed_at, count(*) AS n, count(*) FILTER ("offset" < committed_offset) AS n_passed
  FROM parsed_messages LEFT JOIN done USING (partition) WHERE topic = 'reddit' GROUP BY ALL),
stored AS (SELECT id, min(coalesce(processing_time, time_stamp)) AS first_stored_at, count(*) AS n FROM stored_posts GROUP BY ALL)
SELECT id, first_fetched_at, first_sent_at, first_landed_at, first_stored_at,
  CASE WHEN stored.n > 0 THEN 'stored' WHEN n_passed > 0 THEN 'write_lost' WHEN landed.n > 0 THEN 'unread'
       WHEN sent.n > 0 THEN 'send_lost' ELSE 'not_sent' END AS stage
FROM feed LEFT JOIN sent USING (id) LEFT JOIN landed USING (id) LEFT JOIN stored USING (id)
