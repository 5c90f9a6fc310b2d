-- Paired dwell in seconds per subscriber and station.
WITH parts AS (SELECT file, string_split(line, ',') AS p FROM cell_log),
ev AS (
  SELECT file, p[1] AS mobile, TRY_CAST(p[2] AS BIGINT) AS ts14, p[3] AS station_id, p[4] AS event_type
  FROM parts
  WHERE len(p) >= 4 AND regexp_matches(p[2], '^[0-9]{14}$') AND try_strptime(p[2], '%Y%m%d%H%M%S') IS NOT NULL
),
secs AS (
  SELECT mobile, station_id,
         count_if(event_type = '1') AS attaches, count_if(event_type <> '1') AS detaches,
         sum(CASE WHEN event_type = '1' THEN -1 ELSE 1 END
             * CAST(epoch(strptime(CAST(ts14 AS VARCHAR), '%Y%m%d%H%M%S')) AS BIGINT)) AS s
  FROM ev GROUP BY mobile, station_id
),
dwell AS (
  SELECT mobile, station_id, CAST(CASE WHEN attaches = detaches THEN s END AS BIGINT) AS dwell FROM secs
)
SELECT mobile, station_id, dwell FROM dwell
