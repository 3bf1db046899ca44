SELECT topic, count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       sum(octet_length(value)) AS total_bytes, max(octet_length(value)) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes
FROM messages GROUP BY topic
