-- One row per host with its top three URLs as an ordered list.
WITH parts AS (SELECT string_split(line, chr(9)) AS p FROM visit_log),
urls AS (SELECT p[2] AS url FROM parts WHERE len(p) >= 2),
hosted AS (
  SELECT url, nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS host
  FROM urls
),
counts AS (SELECT url, host, count(*) AS cnt FROM hosted WHERE host IS NOT NULL GROUP BY url, host)
SELECT host, list(struct_pack(rnk := CAST(rnk AS INTEGER), url := url, cnt := cnt) ORDER BY rnk) AS top
FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY cnt DESC, url) AS rnk FROM counts)
WHERE rnk <= 3
GROUP BY host
