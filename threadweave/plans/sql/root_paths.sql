{latest_clean}
SELECT w.start_id, w.cur AS id, CAST(w.hop AS INTEGER) AS hop, r.root_id, CAST(r.n_edges AS INTEGER) AS n_edges
FROM reached r
JOIN latest m ON m.id = r.start_id AND m.match <> ''
JOIN walk w ON w.start_id = r.start_id
WHERE r.n_edges >= {min_edges} AND r.n_edges <= {max_edges}
