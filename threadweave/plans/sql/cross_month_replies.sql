WITH clean AS (
  SELECT id,
         CASE WHEN starts_with(parent_id, 't1_') THEN substr(parent_id, 4) ELSE parent_id END AS parent_id,
         created_utc, retrieved_on
  FROM raw_comments WHERE starts_with(parent_id, 't1_') OR starts_with(parent_id, 't3_')
),
latest AS (
  SELECT id, parent_id,
         CASE WHEN regexp_full_match(created_utc, '-?[0-9]{1,18}')
              THEN strftime(to_timestamp(CAST(created_utc AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m') END AS m
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST) AS rn FROM clean)
  WHERE rn = 1
)
SELECT p.m AS parent_month, c.m AS child_month, count(*) AS n_replies
FROM latest c JOIN latest p ON p.id = c.parent_id
WHERE c.m IS NOT NULL AND p.m IS NOT NULL
GROUP BY p.m, c.m
