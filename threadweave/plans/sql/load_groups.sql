WITH objects AS (
  SELECT match_group, unnest(list_filter(string_split(document, chr(10)), lambda x: x <> '')) AS line
  FROM group_store
)
SELECT match_group,
       json_extract_string(line, '$.component') AS component, json_extract_string(line, '$.id') AS id,
       json_extract_string(line, '$.parent_id') AS parent_id, json_extract_string(line, '$.author') AS author,
       json_extract_string(line, '$.body') AS body, json_extract_string(line, '$.score') AS score,
       json_extract_string(line, '$.subreddit') AS subreddit, json_extract_string(line, '$.post_id') AS post_id,
       json_extract_string(line, '$.match') AS match, TRY_CAST(json_extract(line, '$.count') AS BIGINT) AS count
FROM objects
