WITH trimmed AS (
  SELECT line_id, file_name, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM archive_lines
)
SELECT line_id, file_name, CASE WHEN t = '' THEN 'blank' ELSE 'malformed' END AS kind
FROM trimmed
WHERE t = '' OR coalesce(CASE WHEN json_valid(t) THEN json_type(t) END, '') <> 'OBJECT'
