{latest_clean}
, on_path AS (
  SELECT DISTINCT w.cur AS id, r.root_id
  FROM reached r
  JOIN latest m ON m.id = r.start_id AND m.match <> ''
  JOIN walk w ON w.start_id = r.start_id
  WHERE r.n_edges >= 1
),
linked AS (
  SELECT l.*, min(l.id) OVER (PARTITION BY o.root_id) AS component FROM latest l JOIN on_path o USING (id)
)
SELECT subreddit AS source, match AS target, count(*) AS n_mentions, count(DISTINCT component) AS n_conversations,
       count(DISTINCT author) AS n_authors
FROM linked WHERE match <> '' GROUP BY subreddit, match
