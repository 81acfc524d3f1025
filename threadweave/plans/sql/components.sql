-- Shared prefix: component labels of the whole reply graph by min-label propagation.
WITH RECURSIVE clean AS (
  SELECT id,
         CASE WHEN starts_with(parent_id, 't1_') THEN substr(parent_id, 4) ELSE parent_id END AS parent_id,
         body, retrieved_on
  FROM raw_comments
  WHERE starts_with(parent_id, 't1_') OR starts_with(parent_id, 't3_')
),
latest AS (
  SELECT id, parent_id, regexp_extract(body, '{pattern}', 1) AS match
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST) AS rn FROM clean)
  WHERE rn = 1
),
links AS (
  SELECT c.id AS a, p.id AS b FROM latest c JOIN latest p ON p.id = c.parent_id
  UNION SELECT p.id, c.id FROM latest c JOIN latest p ON p.id = c.parent_id
),
labels(id, label) AS (
  SELECT id, id FROM latest
  UNION
  SELECT k.b, l.label FROM labels l JOIN links k ON k.a = l.id
),
comp AS (SELECT id, min(label) AS component FROM labels GROUP BY id),
labelled AS (SELECT c.id, c.component, l.match FROM comp c JOIN latest l USING (id))
