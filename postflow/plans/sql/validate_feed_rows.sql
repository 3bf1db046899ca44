SELECT id, fetched_at, reason FROM (
    SELECT id, fetched_at,
           CASE WHEN id IS NULL OR regexp_matches(id, '^\s*$') THEN 'no_id'
                WHEN subreddit.display_name IS NULL OR regexp_matches(subreddit.display_name, '^\s*$') THEN 'no_subreddit'
                WHEN fetched_at IS NULL THEN 'no_fetch_time' END AS reason
    FROM submissions
) WHERE reason IS NOT NULL
