SELECT archive_file, subreddit, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT author) AS n_authors
FROM raw_comments GROUP BY archive_file, subreddit
