WITH once AS (
  SELECT DISTINCT id, retrieved_on, archive_file, created_utc FROM raw_comments
),
months AS (
  SELECT id, retrieved_on, archive_file,
         CASE WHEN regexp_full_match(created_utc, '-?[0-9]{1,18}')
              THEN strftime(to_timestamp(CAST(created_utc AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m') END AS created_month,
         regexp_extract(archive_file, '([0-9]{4}-[0-9]{2})', 1) AS archive_month
  FROM once
)
SELECT id, retrieved_on, archive_file, created_month,
       CAST((CAST(substr(archive_month, 1, 4) AS INTEGER) * 12 + CAST(substr(archive_month, 6, 2) AS INTEGER))
          - (CAST(substr(created_month, 1, 4) AS INTEGER) * 12 + CAST(substr(created_month, 6, 2) AS INTEGER))
          AS INTEGER) AS months_late
FROM months
WHERE created_month IS NOT NULL AND archive_month <> ''
  AND (CAST(substr(archive_month, 1, 4) AS INTEGER) * 12 + CAST(substr(archive_month, 6, 2) AS INTEGER))
    > (CAST(substr(created_month, 1, 4) AS INTEGER) * 12 + CAST(substr(created_month, 6, 2) AS INTEGER))
