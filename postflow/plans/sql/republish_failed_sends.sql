SELECT send_id, post_id, topic, NULL::BLOB AS key, value
FROM send_log s
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.topic = s.topic AND m.value = s.value)
QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY send_id) = 1
