-- Lines that the parsers set aside, with the reason.
WITH v AS (SELECT line, string_split(line, chr(9)) AS p FROM visit_log),
c AS (SELECT file, line, string_split(line, ',') AS p FROM cell_log),
h AS (SELECT line, string_split(line, ',') AS p FROM person_lines)
SELECT 'visit_log' AS source, NULL AS file, line, CASE WHEN len(p) < 2 THEN 'fields' ELSE 'value' END AS reason
FROM v WHERE len(p) < 2 OR NOT regexp_full_match(p[1], '[0-9]{14}') OR p[2] = ''
UNION ALL
SELECT 'cell_log', file, line, CASE WHEN len(p) < 4 THEN 'fields' ELSE 'value' END
FROM c WHERE len(p) < 4 OR NOT regexp_full_match(p[2], '[0-9]{14}') OR try_strptime(p[2], '%Y%m%d%H%M%S') IS NULL
UNION ALL
SELECT 'person_lines', NULL, line, CASE WHEN len(p) < 3 THEN 'fields' ELSE 'value' END
FROM h WHERE len(p) < 3 OR NOT regexp_full_match(trim(p[1]), '[+-]?[0-9]+') OR TRY_CAST(trim(p[1]) AS BIGINT) IS NULL
    OR NOT regexp_full_match(trim(p[3]), '[+-]?[0-9]+') OR TRY_CAST(trim(p[3]) AS INTEGER) IS NULL
UNION ALL
SELECT 'access_log', NULL, line, 'fields' FROM access_log WHERE len(string_split(line, '|')) < 2
UNION ALL
SELECT 'stations', NULL, line, 'fields' FROM stations WHERE len(string_split(line, ',')) < 3
