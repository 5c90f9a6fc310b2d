-- Stations listed more than once.
WITH st AS (
  SELECT p[1] AS station_id, p[2] AS lon, p[3] AS lat
  FROM (SELECT string_split(line, ',') AS p FROM stations) WHERE len(p) >= 3
)
SELECT station_id, count(*) AS listings, count(DISTINCT [lon, lat]) AS positions
FROM st GROUP BY station_id HAVING count(*) >= 2
