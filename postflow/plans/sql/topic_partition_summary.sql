SELECT topic, partition, count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS n_missing,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM messages GROUP BY topic, partition
