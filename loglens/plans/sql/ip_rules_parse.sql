-- Typed IP rules.
WITH rules AS (
  SELECT p[1] AS start_ip, p[2] AS end_ip, CAST(p[3] AS BIGINT) AS start_num, CAST(p[4] AS BIGINT) AS end_num,
         p[5] AS continent, p[6] AS country, p[7] AS province, p[8] AS city, p[9] AS district, p[10] AS isp,
         p[11] AS area_code, p[12] AS country_en, p[13] AS country_code, p[14] AS lon, p[15] AS lat
  FROM (SELECT string_split(line, '|') AS p FROM ip_rules)
)
SELECT * FROM rules
