"""Person records: parsing, filters, multi-key sort and SQL."""

from __future__ import annotations

from loglens.plans import people
from tests.helpers import lines_df


def test_multi_key_sort_small_case(spark):
    scored = spark.createDataFrame(
        [(1, "a", 90, 28), (2, "b", 90, 27), (3, "c", 95, 22)], "id bigint, name string, score int, age int"
    )
    rows = [(r.pos, r.id) for r in people.multi_key_sort(scored).orderBy("pos").collect()]
    assert rows == [(1, 3), (2, 2), (3, 1)]


def test_multi_key_sort_with_nulls_and_ties_in_parallel(spark):
    import random

    rnd = random.Random(5)
    data = []
    for i in range(3000):
        score = None if i % 97 == 0 else rnd.randint(55, 60)
        age = None if i % 89 == 0 else rnd.randint(16, 20)
        data.append((i, f"n{i}", score, age))
    scored = spark.createDataFrame(data, "id bigint, name string, score int, age int").repartition(6)
    got = [(r.pos, r.id) for r in people.multi_key_sort(scored).collect()]

    def key(t):
        _, _, score, age = t
        return (score is None, -(score or 0), age is None, age or 0, t[0])

    want = [(i + 1, t[0]) for i, t in enumerate(sorted(data, key=key))]
    assert sorted(got) == want
    top = [(r.pos, r.id) for r in people.top_scored(scored, 10).orderBy("pos").collect()]
    assert top == want[:10]


def test_person_parsing_and_sql(spark):
    lines = [
        "1,Ann,19",
        "2,Bo,20",
        "3,Cy,35",
        "4,Dee,41",
        "5,Ed,n/a",
        "6,Fa,3O",
        "7,Gu,-1 yrs",
        "8,Hal, 44",
        "9,Ivo",
        "10,Jo,Smith,50",
        "11,Ké,",
        "2,Bo,20",
    ]
    parsed = people.parse_people(lines_df(spark, lines))
    rows = sorted(tuple(r) for r in parsed.rows.collect())
    assert rows == sorted([(1, "Ann", 19), (2, "Bo", 20), (2, "Bo", 20), (3, "Cy", 35), (4, "Dee", 41), (8, "Hal", 44)])
    assert {r.line: r.reason for r in parsed.rejects.collect()}["10,Jo,Smith,50"] == "bad_age"
    adults = people.at_least(parsed.rows, "age", 20).count()
    assert adults == 5
    oldest = [tuple(r) for r in people.oldest_adults_sql(lines_df(spark, lines), view="people_test").orderBy("pos").collect()]
    assert oldest == [(1, 8, "Hal", 44), (2, 4, "Dee", 41)]
    young = people.oldest_adults_sql(lines_df(spark, ["1,A,19", "2,B,20"]), view="people_test").collect()
    assert [tuple(r) for r in young] == [(1, 2, "B", 20)]


def test_generic_delimited_records_and_sql(spark):
    from loglens.operators.sql import query
    from loglens.sources.layouts import delimited_records

    lines = lines_df(spark, ["7|x| 42|", "8|y|n/a|", "9|z"])
    parsed = delimited_records(lines, "|", [(0, "id", "bigint"), (1, "name", "string"), (2, "age", "int")])
    assert [tuple(r) for r in parsed.rows.collect()] == [(7, "x", 42)]
    assert sorted(r.reason for r in parsed.rejects.collect()) == ["bad_age", "too_few_fields"]
    out = query(spark, "SELECT name FROM recs WHERE age >= 20", recs=parsed.rows)
    assert [r.name for r in out.collect()] == ["x"]


def test_person_parse_can_fail_on_the_first_bad_line(spark):
    import pytest

    from loglens.sources.layouts import delimited_records

    parsed = people.parse_people(lines_df(spark, ["1,Ann,19", "2,Bo,n/a"]), on_error="fail")
    with pytest.raises(Exception, match="invalid line \\(bad_age\\): 2,Bo,n/a"):
        parsed.rows.collect()
    generic = delimited_records(lines_df(spark, ["x;1"], file="f.txt"), ";", [(0, "id", "int")], on_error="fail")
    with pytest.raises(Exception, match="bad_id"):
        generic.rows.collect()
