-- The ten best-scored people, younger first among equal scores.
SELECT CAST(pos AS INTEGER) AS pos, id, name, score, age
FROM (SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, age ASC NULLS LAST, id) AS pos FROM scored_people)
WHERE pos <= 10
