{latest_clean}
SELECT subreddit, count(*) AS n_links, count(*) FILTER (WHERE match = subreddit) AS n_self_links,
       CAST(count(*) FILTER (WHERE match = subreddit) AS DOUBLE) / count(*) AS self_share
FROM latest WHERE match <> '' GROUP BY subreddit
