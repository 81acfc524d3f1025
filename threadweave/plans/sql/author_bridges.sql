{latest_clean}
, on_path AS (
  SELECT DISTINCT w.cur AS id
  FROM reached r
  JOIN latest m ON m.id = r.start_id AND m.match <> ''
  JOIN walk w ON w.start_id = r.start_id
  WHERE r.n_edges >= 1
)
SELECT author, count(DISTINCT match) AS n_targets, list_sort(list(DISTINCT match)) AS targets, count(*) AS n_mentions
FROM latest l JOIN on_path USING (id)
WHERE match <> '' AND author IS NOT NULL AND author <> '[deleted]'
GROUP BY author HAVING count(DISTINCT match) >= 2
