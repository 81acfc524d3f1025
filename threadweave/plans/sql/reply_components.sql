{components}
SELECT id, component FROM comp
