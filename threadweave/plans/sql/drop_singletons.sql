{components}
SELECT id, component, count FROM (SELECT id, component, count(*) OVER (PARTITION BY component) AS count FROM comp)
WHERE count >= 2
