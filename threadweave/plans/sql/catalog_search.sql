SELECT CAST(row_number() OVER (ORDER BY text) - 1 AS INTEGER) AS id, text
FROM (SELECT DISTINCT match_group AS text FROM group_store
      WHERE contains(lower(match_group), 'ka') ORDER BY text LIMIT 1000)
