{latest_clean}
, chain_rows AS (
  SELECT m.match AS match_group, w.start_id, w.hop, l.author, l.body
  FROM reached r
  JOIN latest m ON m.id = r.start_id AND m.match <> ''
  JOIN walk w ON w.start_id = r.start_id
  JOIN latest l ON l.id = w.cur
  WHERE r.n_edges >= 1
)
SELECT match_group, start_id, count(*) AS n_comments, list(author ORDER BY hop DESC) AS authors,
       string_agg(coalesce(body, ''), chr(10) || '---' || chr(10) ORDER BY hop DESC) AS transcript
FROM chain_rows GROUP BY match_group, start_id
