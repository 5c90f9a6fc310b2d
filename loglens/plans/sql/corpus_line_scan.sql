-- Every corpus line.
SELECT file, line FROM corpus_lines
