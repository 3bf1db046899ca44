WITH t AS (SELECT DISTINCT subreddit.display_name AS subreddit, id, created_utc FROM submissions
           WHERE subreddit.display_name IS NOT NULL),
w AS (SELECT subreddit, id, time_bucket(INTERVAL 15 MINUTE, created_utc, TIMESTAMPTZ '1970-01-01 00:00:00+00')
                            - INTERVAL (15 * k) MINUTE AS window_start
      FROM t, range(4) r(k))
SELECT subreddit, window_start, count(DISTINCT id) AS n_posts FROM w GROUP BY ALL
