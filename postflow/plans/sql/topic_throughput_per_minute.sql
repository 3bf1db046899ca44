SELECT topic, time_bucket(INTERVAL 1 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS n_messages, coalesce(sum(octet_length(value)), 0) AS n_bytes
FROM messages GROUP BY ALL
