-- Visits per host and UTC hour of the visit time.
WITH parts AS (SELECT string_split(line, chr(9)) AS p FROM visit_log),
visits AS (
  SELECT p[1] AS ts, nullif(regexp_extract(p[2], '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS host
  FROM parts
  WHERE len(p) >= 2 AND regexp_matches(p[1], '^[0-9]{14}$') AND p[2] <> ''
)
SELECT host, date_trunc('hour', try_strptime(ts, '%Y%m%d%H%M%S')) AS hour, count(*) AS cnt
FROM visits
WHERE host IS NOT NULL AND try_strptime(ts, '%Y%m%d%H%M%S') IS NOT NULL
GROUP BY ALL
