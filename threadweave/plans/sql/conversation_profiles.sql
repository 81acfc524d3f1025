{latest_clean}
, on_path AS (
  SELECT DISTINCT w.cur AS id, r.root_id
  FROM reached r
  JOIN latest m ON m.id = r.start_id AND m.match <> ''
  JOIN walk w ON w.start_id = r.start_id
  WHERE r.n_edges >= 1
),
linked AS (
  SELECT l.*, o.root_id, min(l.id) OVER (PARTITION BY o.root_id) AS component, d.n_edges AS depth
  FROM latest l JOIN on_path o USING (id) JOIN reached d ON d.start_id = l.id
)
SELECT k.component, k.root_id, max(CASE WHEN k.id = k.root_id THEN k.post_id END) AS post_id, count(*) AS n_comments,
       CAST(max(k.depth) AS INTEGER) AS depth, count(DISTINCT k.author) AS n_authors,
       count(*) FILTER (WHERE k.match <> '') AS n_mentions,
       count(DISTINCT k.match) FILTER (WHERE k.match <> '') AS n_targets, count(DISTINCT k.subreddit) AS n_sources
FROM linked k GROUP BY k.component, k.root_id
