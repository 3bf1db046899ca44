WITH theirs AS (
  SELECT id FROM submissions WHERE lower(author.name) = 'harbor_relay_bot'
  UNION SELECT id FROM stored_posts WHERE lower(author) = 'harbor_relay_bot'
  UNION SELECT id FROM parsed_messages WHERE lower(author) = 'harbor_relay_bot')
SELECT * FROM stored_posts s
WHERE coalesce(lower(author) <> 'harbor_relay_bot', true) AND NOT EXISTS (SELECT 1 FROM theirs t WHERE t.id = s.id)
