WITH RECURSIVE docs AS (
  SELECT match_group, list_filter(string_split(document, chr(10)), lambda x: x <> '') AS l FROM group_store
),
objects AS (
  SELECT match_group, unnest(l) AS line, unnest(range(len(l))) AS pos FROM docs
),
firsts AS (
  SELECT * FROM (
    SELECT match_group, pos, json_extract_string(line, '$.id') AS id,
           json_extract_string(line, '$.parent_id') AS parent_id, json_extract_string(line, '$.match') AS match,
           json_extract_string(line, '$.subreddit') AS subreddit,
           row_number() OVER (PARTITION BY match_group, json_extract_string(line, '$.id') ORDER BY pos) AS rn
    FROM objects)
  WHERE rn = 1
),
walk(match_group, start_id, hop, cur, path) AS (
  SELECT match_group, id, 0, id, [id] FROM firsts WHERE match = match_group
  UNION ALL
  SELECT w.match_group, w.start_id, w.hop + 1, p.id, list_append(w.path, p.id)
  FROM walk w
  JOIN firsts c ON c.match_group = w.match_group AND c.id = w.cur
  JOIN firsts p ON p.match_group = w.match_group AND p.id = c.parent_id
  WHERE NOT list_contains(w.path, p.id)
),
long_enough AS (SELECT match_group, start_id FROM walk GROUP BY match_group, start_id HAVING max(hop) >= 1),
chain_rows AS (
  SELECT w.match_group, w.start_id, CAST(w.hop AS INTEGER) AS hop, w.cur AS id, f.parent_id, f.subreddit
  FROM walk w
  JOIN long_enough USING (match_group, start_id)
  JOIN firsts f ON f.match_group = w.match_group AND f.id = w.cur
)
SELECT * FROM chain_rows
