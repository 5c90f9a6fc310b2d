-- Distinct tokens.
WITH toks AS (
  SELECT file,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM corpus_lines
),
words AS (SELECT file, unnest(t) AS word FROM toks),
counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)
SELECT DISTINCT word FROM words
