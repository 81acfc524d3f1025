{latest_clean}
, chain_rows AS (
  SELECT m.match AS match_group, w.start_id, w.cur AS id, l.parent_id, l.subreddit
  FROM reached r
  JOIN latest m ON m.id = r.start_id AND m.match <> ''
  JOIN walk w ON w.start_id = r.start_id
  JOIN latest l ON l.id = w.cur
  WHERE r.n_edges >= 1
)
SELECT match_group, subreddit, parent_id AS src, id AS dst, count(DISTINCT start_id) AS n_chains
FROM chain_rows GROUP BY match_group, subreddit, parent_id, id
