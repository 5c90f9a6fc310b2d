-- Lines of each address in sessions with at most 30 minutes between neighbours.
WITH acc AS (
  SELECT p[1][1:14] AS time, string_split(p[2], '.') AS q, p[2] AS ip
  FROM (SELECT string_split(line, '|') AS p FROM access_log) WHERE len(p) >= 2
),
valid AS (
  SELECT CAST(q[1] AS BIGINT) * 16777216 + CAST(q[2] AS BIGINT) * 65536 + CAST(q[3] AS BIGINT) * 256 + CAST(q[4] AS BIGINT) AS ip_num,
         strptime(time, '%Y%m%d%H%M%S') AS ts
  FROM acc
  WHERE regexp_matches(time, '^[0-9]{14}$') AND try_strptime(time, '%Y%m%d%H%M%S') IS NOT NULL
    AND regexp_matches(ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
    AND list_bool_and(list_transform(q, lambda x: coalesce(TRY_CAST(x AS BIGINT), 256) <= 255))
),
starts AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip_num ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts FROM valid
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY ip_num ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM starts
)
SELECT ip_num, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests FROM numbered GROUP BY ip_num, session
