SELECT key, value, topic, partition, "offset", "timestamp" FROM messages WHERE value IS NULL
UNION ALL
SELECT key, value, topic, partition, "offset", "timestamp" FROM messages WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY "timestamp", partition, "offset") = 1
