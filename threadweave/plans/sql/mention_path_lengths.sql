{latest_clean}
SELECT m.match AS target, CAST(r.n_edges AS INTEGER) AS n_edges, count(*) AS n_paths
FROM reached r JOIN latest m ON m.id = r.start_id AND m.match <> ''
WHERE r.n_edges >= 1
GROUP BY m.match, r.n_edges
