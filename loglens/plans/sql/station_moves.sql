-- Moves between the stations of neighbouring attaches.
WITH parts AS (SELECT string_split(line, ',') AS p FROM cell_log),
ev AS (
  SELECT DISTINCT p[1] AS mobile, strptime(p[2], '%Y%m%d%H%M%S') AS ts, p[3] AS station_id, p[4] AS event_type
  FROM parts
  WHERE len(p) >= 4 AND regexp_matches(p[2], '^[0-9]{14}$') AND try_strptime(p[2], '%Y%m%d%H%M%S') IS NOT NULL
)
,
steps AS (
  SELECT mobile, station_id AS to_station, lag(station_id) OVER (PARTITION BY mobile ORDER BY ts, station_id) AS from_station
  FROM ev WHERE event_type = '1'
)
SELECT from_station, to_station, count(*) AS moves, count(DISTINCT mobile) AS subscribers
FROM steps WHERE from_station <> to_station GROUP BY from_station, to_station
