-- The ten heaviest words of each file by count and rarity over files.
WITH tokens AS (SELECT file, unnest(string_split(line, ' ')) AS word FROM corpus_lines),
counts AS (SELECT file, word, count(*) AS cnt FROM tokens WHERE word <> '' GROUP BY file, word),
weights AS (
  SELECT file, word, cnt,
         round(cnt * ln((SELECT count(DISTINCT file) FROM corpus_lines) / count(*) OVER (PARTITION BY word)), 6) AS weight
  FROM counts
)
SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY weight DESC, word) AS INT) AS rnk, word, cnt, weight
FROM weights QUALIFY rnk <= 10
