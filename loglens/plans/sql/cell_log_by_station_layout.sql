-- Typed cell events (the rows the station layout holds).
WITH parts AS (SELECT file, string_split(line, ',') AS p FROM cell_log),
ev AS (
  SELECT file, p[1] AS mobile, TRY_CAST(p[2] AS BIGINT) AS ts14, p[3] AS station_id, p[4] AS event_type
  FROM parts
  WHERE len(p) >= 4 AND regexp_matches(p[2], '^[0-9]{14}$') AND try_strptime(p[2], '%Y%m%d%H%M%S') IS NOT NULL
)
SELECT mobile, ts14, station_id, event_type FROM ev
