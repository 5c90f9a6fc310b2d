-- People aged 20 or more.
WITH pp AS (SELECT string_split(line, ',') AS p FROM person_lines),
ppl AS (
  SELECT TRY_CAST(trim(p[1]) AS BIGINT) AS id, p[2] AS name, TRY_CAST(trim(p[3]) AS INTEGER) AS age
  FROM pp
  WHERE len(p) >= 3 AND regexp_matches(trim(p[1]), '^[+-]?[0-9]+$') AND regexp_matches(trim(p[3]), '^[+-]?[0-9]+$')
),
people AS (SELECT * FROM ppl WHERE id IS NOT NULL AND age IS NOT NULL)
SELECT id, name, age FROM people WHERE age >= 20
