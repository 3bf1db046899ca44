SELECT topic, value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(DISTINCT partition) AS n_partitions
FROM messages WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
