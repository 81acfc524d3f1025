{latest_clean}
, on_path AS (
  SELECT DISTINCT w.cur AS id, r.root_id
  FROM reached r
  JOIN latest m ON m.id = r.start_id AND m.match <> ''
  JOIN walk w ON w.start_id = r.start_id
  WHERE r.n_edges >= {min_edges} AND r.n_edges <= {max_edges}
),
linked AS (
  SELECT l.*, min(l.id) OVER (PARTITION BY o.root_id) AS component
  FROM latest l JOIN on_path o USING (id)
),
pairs AS (SELECT DISTINCT component, match AS match_group FROM linked WHERE match <> ''),
groups AS (SELECT p.match_group, l.* FROM pairs p JOIN linked l USING (component)),
per AS (
  SELECT match_group, count(DISTINCT component) AS n_conversations, count(*) AS n_comments,
         count(*) FILTER (WHERE match = match_group) AS n_mentions, count(DISTINCT subreddit) AS n_sources
  FROM groups GROUP BY match_group
)
SELECT *, CAST(row_number() OVER (ORDER BY n_conversations DESC, n_comments DESC, match_group) AS INTEGER) AS rank
FROM per
