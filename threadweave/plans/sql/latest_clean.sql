-- Shared prefix: one clean row per id (greatest retrieved_on) with its bare-link target.
WITH RECURSIVE clean AS (
  SELECT id,
         CASE WHEN starts_with(parent_id, 't1_') THEN substr(parent_id, 4) ELSE parent_id END AS parent_id,
         author, body, score, subreddit, link_id AS post_id, retrieved_on
  FROM raw_comments
  WHERE starts_with(parent_id, 't1_') OR starts_with(parent_id, 't3_')
),
latest AS (
  SELECT id, parent_id, author, body, score, subreddit, post_id,
         regexp_extract(body, '{pattern}', 1) AS match
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST) AS rn FROM clean)
  WHERE rn = 1
),
walk(start_id, cur, hop, path, stop) AS (
  SELECT id, id, 0, [id],
         CASE WHEN starts_with(parent_id, 't3_') THEN 'root' END
  FROM latest
  UNION ALL
  SELECT w.start_id, p.id, w.hop + 1, list_append(w.path, p.id),
         CASE WHEN starts_with(p.parent_id, 't3_') THEN 'root' END
  FROM walk w
  JOIN latest c ON c.id = w.cur
  JOIN latest p ON p.id = c.parent_id
  WHERE w.stop IS NULL AND NOT list_contains(w.path, p.id)
),
reached AS (
  SELECT start_id, cur AS root_id, hop AS n_edges FROM walk WHERE stop = 'root'
)
