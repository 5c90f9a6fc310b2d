-- Every scored person with their position by score desc, age asc, id asc (NULLs last).
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, age ASC NULLS LAST, id) AS pos, id, name, score, age
FROM scored_people
