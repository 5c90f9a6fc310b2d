-- Distinct subscribers with a paired stay at each station in each hour.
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
SELECT station_id, hour, count(DISTINCT mobile) AS subscribers
FROM (SELECT station_id, mobile,
             unnest(generate_series(date_trunc('hour', attached), date_trunc('hour', detached), INTERVAL 1 HOUR)) AS hour
      FROM stays)
GROUP BY station_id, hour
