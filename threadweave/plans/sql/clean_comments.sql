SELECT id,
       CASE WHEN starts_with(parent_id, 't1_') THEN substr(parent_id, 4) ELSE parent_id END AS parent_id,
       author, body, score, subreddit, link_id AS post_id
FROM raw_comments
WHERE starts_with(parent_id, 't1_') OR starts_with(parent_id, 't3_')
