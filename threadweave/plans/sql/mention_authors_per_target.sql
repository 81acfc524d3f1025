{latest_clean}
SELECT match AS target, count(*) AS n_mentions, count(DISTINCT author) AS n_authors
FROM latest WHERE match <> '' GROUP BY match
