{latest_clean}
, last_step AS (
  SELECT w.start_id, w.cur, w.stop, w.path,
         row_number() OVER (PARTITION BY w.start_id ORDER BY w.hop DESC) AS rn
  FROM walk w
),
ends AS (
  SELECT s.start_id, s.stop, c.parent_id AS next_parent,
         list_contains(s.path, c.parent_id) AS loops,
         EXISTS (SELECT 1 FROM latest p WHERE p.id = c.parent_id) AS parent_present
  FROM last_step s JOIN latest c ON c.id = s.cur
  WHERE s.rn = 1
)
SELECT r.id,
       CASE WHEN e.start_id IS NULL THEN 'invalid_parent'
            WHEN e.stop = 'root' AND l.parent_id LIKE 't3\_%' ESCAPE '\' THEN 'root'
            WHEN e.stop = 'root' THEN 'reply'
            WHEN e.loops OR e.parent_present THEN 'cycle'
            ELSE 'orphan' END AS status,
       CASE WHEN e.stop IS NULL AND NOT e.loops AND NOT e.parent_present THEN e.next_parent END AS missing_parent
FROM (SELECT DISTINCT id FROM raw_comments) r
LEFT JOIN ends e ON e.start_id = r.id
LEFT JOIN latest l ON l.id = r.id
