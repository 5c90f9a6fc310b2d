-- Every streamed line with its five-second batch.
WITH feed AS (
  SELECT seq, line, CAST(to_timestamp(floor(epoch(arrived_at) / 5) * 5) AT TIME ZONE 'UTC' AS TIMESTAMP) AS batch_start
  FROM line_feed
),
toks AS (
  SELECT batch_start,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM feed
),
counts AS (SELECT batch_start, word, count(*) AS cnt FROM (SELECT batch_start, unnest(t) AS word FROM toks) GROUP BY ALL)
SELECT seq, batch_start, line FROM feed
