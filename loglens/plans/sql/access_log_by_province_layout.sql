-- Geolocated access lines (the rows the province layout holds).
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
),
rules AS (
  SELECT p[1] AS start_ip, p[2] AS end_ip, CAST(p[3] AS BIGINT) AS start_num, CAST(p[4] AS BIGINT) AS end_num,
         p[5] AS continent, p[6] AS country, p[7] AS province, p[8] AS city, p[9] AS district, p[10] AS isp,
         p[11] AS area_code, p[12] AS country_en, p[13] AS country_code, p[14] AS lon, p[15] AS lat
  FROM (SELECT string_split(line, '|') AS p FROM ip_rules)
)
SELECT a.stamp, a.ip, a.ip_num, r.province FROM addr a LEFT JOIN rules r ON a.ip_num BETWEEN r.start_num AND r.end_num
