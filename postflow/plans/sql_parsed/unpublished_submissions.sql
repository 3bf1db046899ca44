SELECT id, subreddit.display_name AS subreddit, fetched_at AS first_fetched_at
FROM submissions
WHERE id NOT IN (SELECT id FROM parsed_messages WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
