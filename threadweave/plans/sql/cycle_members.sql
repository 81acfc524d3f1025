{latest_clean}
, last_step AS (
  SELECT w.start_id, w.cur, w.path, row_number() OVER (PARTITION BY w.start_id ORDER BY w.hop DESC) AS rn
  FROM walk w WHERE w.stop IS NULL
)
SELECT s.start_id AS id, list_min(s.path) AS cycle_id, CAST(len(s.path) AS INTEGER) AS cycle_length
FROM last_step s JOIN latest c ON c.id = s.cur
WHERE s.rn = 1 AND c.parent_id = s.start_id
