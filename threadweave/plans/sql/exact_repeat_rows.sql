SELECT id, retrieved_on, count(*) AS copies FROM raw_comments GROUP BY id, retrieved_on HAVING count(*) > 1
