SELECT s.send_id, m.topic, m.partition, m."offset", epoch_us(m."timestamp") - epoch_us(s.sent_at) AS latency_us
FROM send_log s JOIN messages m
  ON s.topic = m.topic AND s.value = m.value
 AND m."timestamp" >= s.sent_at - INTERVAL 1 MINUTE AND m."timestamp" <= s.sent_at + INTERVAL 1 HOUR
