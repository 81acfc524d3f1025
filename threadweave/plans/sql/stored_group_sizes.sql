WITH objects AS (
  SELECT match_group, unnest(list_filter(string_split(document, chr(10)), lambda x: x <> '')) AS line
  FROM group_store
),
rows AS (
  SELECT match_group, json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.component') AS component,
         json_extract_string(line, '$.match') AS match, json_extract_string(line, '$.subreddit') AS subreddit,
         TRY_CAST(json_extract(line, '$.count') AS BIGINT) AS count
  FROM objects
)
SELECT match_group, count(*) AS n_rows, count(DISTINCT id) AS n_comments, count(DISTINCT component) AS n_components,
       count(*) FILTER (WHERE match = match_group) AS n_mentions, count(DISTINCT subreddit) AS n_sources,
       max(count) AS max_count
FROM rows GROUP BY match_group
