WITH done AS (SELECT topic, partition, max(end_offset) AS committed_offset FROM ingest_offsets WHERE committed GROUP BY ALL)
SELECT m.topic, m.partition, any_value(d.committed_offset) AS committed_offset, max(m."offset") AS newest_offset,
       greatest(max(m."offset") + 1 - coalesce(any_value(d.committed_offset), min(m."offset")), 0) AS lag,
       count(*) FILTER (d.committed_offset IS NULL OR m."offset" >= d.committed_offset) AS n_unread
FROM messages m LEFT JOIN done d USING (topic, partition)
WHERE m.topic IN (SELECT topic FROM ingest_offsets)
GROUP BY m.topic, m.partition
