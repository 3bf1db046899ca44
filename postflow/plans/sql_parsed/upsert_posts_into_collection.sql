WITH t AS (
    SELECT id, title, author, subreddit, score, num_comments, 'topic' AS source
    FROM parsed_messages WHERE topic = 'reddit' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
),
c AS (
    SELECT id, title, author, subreddit, score, num_comments, 'collection' AS source
    FROM stored_posts WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM t)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(processing_time, time_stamp) DESC, _id DESC) = 1
)
SELECT * FROM t UNION ALL SELECT * FROM c
