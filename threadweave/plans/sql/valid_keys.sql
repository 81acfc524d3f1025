-- Every occurrence of r/ is a split point; the text before it decides whether it
-- starts a link and the text after it gives the candidate run.
WITH parts AS (
  SELECT string_split(body, 'r/') AS p FROM raw_comments WHERE body IS NOT NULL
),
occurrences AS (
  SELECT p, unnest(range(1, len(p))) AS k FROM parts
),
sides AS (
  SELECT array_to_string(p[1:k], 'r/') AS before, array_to_string(p[k + 1:], 'r/') AS after FROM occurrences
),
candidates AS (
  SELECT regexp_extract(after, '^[^ \t\n\r\f\x0B]+') AS candidate, before FROM sides
)
SELECT DISTINCT candidate, regexp_full_match(candidate, '[A-Za-z0-9_]+') AS valid
FROM candidates
WHERE candidate <> '' AND (before = '' OR NOT regexp_matches(right(before, 1), '[A-Za-z0-9_]'))
