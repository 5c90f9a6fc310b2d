-- Typed access-log fields.
WITH acc AS (
  SELECT p[1] AS stamp, p[2] AS ip, p[3] AS host, p[4] AS path
  FROM (SELECT string_split(line, '|') AS p FROM access_log) WHERE len(p) >= 2
),
quads AS (
  SELECT *, CASE WHEN regexp_matches(ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
                 THEN list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT)) END AS q
  FROM acc
),
addr AS (
  SELECT stamp, ip, host, path,
         CASE WHEN list_bool_and(list_transform(q, lambda x: x IS NOT NULL AND x BETWEEN 0 AND 255))
              THEN q[1] * 16777216 + q[2] * 65536 + q[3] * 256 + q[4] END AS ip_num
  FROM quads
)
SELECT stamp, ip, host, path FROM acc
