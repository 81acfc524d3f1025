{latest_clean}
SELECT id, subreddit, post_id, match FROM latest WHERE match <> ''
