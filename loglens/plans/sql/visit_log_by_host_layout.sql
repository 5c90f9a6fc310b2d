-- Typed visits, also those with an empty URL (the rows the host layout holds).
WITH parts AS (SELECT string_split(line, chr(9)) AS p FROM visit_log)
SELECT TRY_CAST(p[1] AS BIGINT) AS ts14, p[2] AS url,
       nullif(regexp_extract(p[2], '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS host
FROM parts
WHERE len(p) >= 2 AND regexp_matches(p[1], '^[0-9]{14}$')
