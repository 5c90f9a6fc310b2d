-- Station with most time by night and by day per subscriber; stays are cut at every full hour.
WITH RECURSIVE parts AS (SELECT string_split(line, ',') AS p FROM cell_log),
ev AS (
  SELECT DISTINCT p[1] AS mobile, strptime(p[2], '%Y%m%d%H%M%S') AS ts, p[3] AS station_id, p[4] AS event_type
  FROM parts
  WHERE len(p) >= 4 AND regexp_matches(p[2], '^[0-9]{14}$') AND try_strptime(p[2], '%Y%m%d%H%M%S') IS NOT NULL
),
-- One event after another; open_at is the stack of open attaches.
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY mobile, station_id ORDER BY ts, event_type <> '1', event_type) AS i FROM ev
),
walk AS (
  SELECT mobile, station_id, 0::BIGINT AS i, []::TIMESTAMP[] AS open_at, NULL::TIMESTAMP AS attached, NULL::TIMESTAMP AS detached
  FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.mobile, n.station_id, n.i,
         CASE WHEN n.event_type = '1' THEN list_append(w.open_at, n.ts) ELSE w.open_at[:-2] END,
         CASE WHEN n.event_type <> '1' THEN w.open_at[-1] END, n.ts
  FROM walk w JOIN numbered n ON n.mobile = w.mobile AND n.station_id = w.station_id AND n.i = w.i + 1
),
stays AS (SELECT mobile, station_id, attached, detached FROM walk WHERE attached IS NOT NULL)
,
parts_of_stays AS (
  SELECT mobile, station_id, hour(h) BETWEEN 8 AND 19 AS by_day,
         epoch(least(detached, h + INTERVAL 1 HOUR)) - epoch(greatest(attached, h)) AS s
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', attached), detached, INTERVAL 1 HOUR)) AS h FROM stays)
),
sums AS (
  SELECT mobile, CASE WHEN by_day THEN 'work' ELSE 'home' END AS place, station_id, CAST(sum(s) AS BIGINT) AS seconds
  FROM parts_of_stays GROUP BY ALL HAVING sum(s) > 0
),
best AS (
  SELECT * FROM sums QUALIFY row_number() OVER (PARTITION BY mobile, place ORDER BY seconds DESC, station_id) = 1
),
listed AS (
  SELECT p[1] AS station_id, min({'lon': p[2], 'lat': p[3]}) AS position
  FROM (SELECT string_split(line, ',') AS p FROM stations) WHERE len(p) >= 3 GROUP BY ALL
)
SELECT mobile, place, station_id, seconds, position.lon AS lon, position.lat AS lat
FROM best LEFT JOIN listed USING (station_id)
