SELECT id, max(retrieved_on) AS retrieved_on, count(*) AS n_records, count(DISTINCT retrieved_on) AS n_versions,
       arg_max(score, retrieved_on) AS score, arg_max(body, retrieved_on) AS body,
       arg_max(edited, retrieved_on) AS edited, arg_max(archive_file, retrieved_on) AS archive_file
FROM raw_comments GROUP BY id
