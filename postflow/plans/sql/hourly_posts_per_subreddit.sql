WITH t AS (SELECT DISTINCT subreddit.display_name AS subreddit, id,
                  time_bucket(INTERVAL 1 HOUR, created_utc, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
           FROM submissions WHERE subreddit.display_name IS NOT NULL)
SELECT subreddit, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT id) AS n_posts
FROM t GROUP BY ALL
