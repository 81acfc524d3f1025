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
)
SELECT component, count(DISTINCT match) FILTER (WHERE match <> '') AS n_targets,
       list_sort(list(DISTINCT match) FILTER (WHERE match <> '')) AS targets, count(*) AS n_comments
FROM linked GROUP BY component
HAVING count(DISTINCT match) FILTER (WHERE match <> '') >= 2
