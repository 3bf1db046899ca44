SELECT id, title, author, subreddit, score, num_comments, topic, partition, "offset", "timestamp"
FROM parsed_messages WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, partition DESC, "offset" DESC) = 1
