-- Logged stations missing from the station file.
WITH parts AS (SELECT file, string_split(line, ',') AS p FROM cell_log),
ev AS (
  SELECT file, p[1] AS mobile, TRY_CAST(p[2] AS BIGINT) AS ts14, p[3] AS station_id, p[4] AS event_type
  FROM parts
  WHERE len(p) >= 4 AND regexp_matches(p[2], '^[0-9]{14}$') AND try_strptime(p[2], '%Y%m%d%H%M%S') IS NOT NULL
),
st AS (
  SELECT p[1] AS station_id, p[2] AS lon, p[3] AS lat
  FROM (SELECT string_split(line, ',') AS p FROM stations) WHERE len(p) >= 3
)
SELECT station_id, count(*) AS events, count(DISTINCT mobile) AS subscribers
FROM ev WHERE station_id NOT IN (SELECT station_id FROM st) GROUP BY station_id
