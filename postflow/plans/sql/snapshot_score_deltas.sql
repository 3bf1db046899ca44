WITH snaps AS (SELECT DISTINCT id, fetched_at, score, num_comments FROM submissions)
SELECT id, fetched_at, score, num_comments,
       CAST(score - lag(score) OVER w AS INTEGER) AS score_delta,
       CAST(num_comments - lag(num_comments) OVER w AS INTEGER) AS comments_delta,
       (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 3.6e9 AS hours_since_prev
FROM snaps WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
