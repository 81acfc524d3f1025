{components}
SELECT id, component, match FROM labelled
WHERE component IN (SELECT component FROM labelled WHERE match <> '')
