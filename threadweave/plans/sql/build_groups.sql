{latest_clean}
, on_path AS (
  SELECT DISTINCT w.cur AS id, r.root_id
  FROM reached r
  JOIN latest m ON m.id = r.start_id AND m.match <> ''
  JOIN walk w ON w.start_id = r.start_id
  WHERE r.n_edges >= {min_edges} AND r.n_edges <= {max_edges}
),
linked AS (
  SELECT l.*, min(l.id) OVER (PARTITION BY o.root_id) AS component,
         count(*) OVER (PARTITION BY o.root_id) AS count
  FROM latest l JOIN on_path o USING (id)
),
pairs AS (SELECT DISTINCT component, match AS match_group FROM linked WHERE match <> '')
SELECT p.component, p.match_group, l.id, l.parent_id, l.author, l.body, l.score, l.subreddit,
       l.post_id, l.match, l.count
FROM pairs p JOIN linked l USING (component)
