{latest_clean}
SELECT l.post_id, count(*) AS n_comments, count(*) FILTER (WHERE r.n_edges = 0) AS n_top_level,
       CAST(max(r.n_edges) AS INTEGER) AS max_depth, count(*) FILTER (WHERE r.n_edges IS NULL) AS n_unrooted,
       count(*) FILTER (WHERE l.match <> '') AS n_mentions
FROM latest l LEFT JOIN reached r ON r.start_id = l.id
GROUP BY l.post_id
