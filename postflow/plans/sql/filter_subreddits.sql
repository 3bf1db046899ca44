SELECT * FROM submissions
WHERE lower(subreddit.display_name) IN (lower('harborlights'), lower('QUILLANDINK'))
