WITH s AS (SELECT topic, value, count(*) AS s FROM send_log WHERE value IS NOT NULL GROUP BY ALL),
l AS (SELECT m.topic, m.value, m.partition, count(*) AS c FROM messages m
      WHERE m.value IS NOT NULL AND (m.topic, m.value) IN (SELECT topic, value FROM s) GROUP BY ALL),
lt AS (SELECT topic, value, sum(c) AS l FROM l GROUP BY ALL)
SELECT topic, partition, 'delivered' AS status, sum(c) AS n_messages FROM l GROUP BY topic, partition
UNION ALL
SELECT s.topic, CAST(NULL AS INTEGER), 'failed', sum(greatest(s.s - coalesce(lt.l, 0), 0))
FROM s LEFT JOIN lt USING (topic, value) GROUP BY s.topic HAVING sum(greatest(s.s - coalesce(lt.l, 0), 0)) > 0
