-- Each subscriber's two top stations as an ordered list.
WITH parts AS (SELECT file, string_split(line, ',') AS p FROM cell_log),
ev AS (
  SELECT file, p[1] AS mobile, TRY_CAST(p[2] AS BIGINT) AS ts14, p[3] AS station_id, p[4] AS event_type
  FROM parts
  WHERE len(p) >= 4 AND regexp_matches(p[2], '^[0-9]{14}$') AND try_strptime(p[2], '%Y%m%d%H%M%S') IS NOT NULL
),
packed AS (
  SELECT mobile, station_id,
         CAST(sum(CAST(CASE WHEN event_type = '1' THEN -ts14 ELSE ts14 END AS HUGEINT)) AS BIGINT) AS dwell
  FROM ev GROUP BY mobile, station_id
)
SELECT mobile, list(struct_pack(rnk := CAST(rnk AS INTEGER), station_id := station_id, dwell := dwell) ORDER BY rnk) AS top
FROM (SELECT *, row_number() OVER (PARTITION BY mobile ORDER BY dwell DESC, station_id) AS rnk FROM packed)
WHERE rnk <= 2 GROUP BY mobile
