{latest_clean}
, on_path AS (
  SELECT DISTINCT w.cur AS id, r.root_id
  FROM reached r
  JOIN latest m ON m.id = r.start_id AND m.match <> ''
  JOIN walk w ON w.start_id = r.start_id
  WHERE r.n_edges >= {min_edges} AND r.n_edges <= {max_edges}
)
SELECT l.id, l.parent_id, l.author, l.body, l.score, l.subreddit, l.post_id, l.match
FROM latest l JOIN on_path USING (id)
