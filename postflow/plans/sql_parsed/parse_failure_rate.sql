SELECT topic, partition, count(*) AS n_messages,
       count(*) FILTER (WHERE id IS NULL AND title IS NULL AND author IS NULL AND subreddit IS NULL
                        AND score IS NULL AND num_comments IS NULL) AS n_all_null,
       n_all_null / n_messages AS share
FROM parsed_messages GROUP BY topic, partition
