{latest_clean}
SELECT l.id, r.root_id, CAST(r.n_edges AS INTEGER) AS depth
FROM latest l LEFT JOIN reached r ON r.start_id = l.id
