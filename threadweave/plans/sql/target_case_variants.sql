{latest_clean}
SELECT lower(match) AS folded, list_sort(list(DISTINCT match)) AS variants, count(*) AS n_mentions
FROM latest WHERE match <> '' GROUP BY lower(match) HAVING count(DISTINCT match) >= 2
