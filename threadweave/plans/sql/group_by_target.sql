{components}
, pairs AS (SELECT DISTINCT component, match AS match_group FROM labelled WHERE match <> '')
SELECT p.component, p.match_group, l.id, l.match FROM pairs p JOIN labelled l USING (component)
