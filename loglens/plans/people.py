"""Typed person records: parsing, filters, multi-key sorts and SQL over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ranking import top_n, with_global_position
from loglens.operators.sql import query
from loglens.sources.layouts import Parsed, person_records
from loglens.sources.lines import read_table

PERSON_TABLE = "person_lines"
SCORED_TABLE = "scored_people"

# The two oldest people of at least a given age, ties by id then name, with
# their 1-based position.  ``{view}`` is the registered table of parsed records.
OLDEST_ADULTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age DESC, id, name) AS INT) AS pos, id, name, age
FROM (
  SELECT id, name, age
  FROM {view}
  WHERE age >= {min_age}
  ORDER BY age DESC, id, name
  LIMIT {n}
) oldest
"""


def parse_people(lines: DataFrame, on_error: str = "drop") -> Parsed:
    """Typed people ``(id, name, age)`` and the quarantined invalid lines."""
    return person_records(lines, on_error)


def people(lines: DataFrame) -> DataFrame:
    """Valid typed people; duplicate lines and reused ids stay separate rows."""
    return person_records(lines).rows


def at_least(df: DataFrame, column: str, threshold: int) -> DataFrame:
    """Rows with ``column >= threshold`` (inclusive), all columns kept."""
    return df.where(F.col(column) >= threshold)


def oldest_adults_sql(lines: DataFrame, min_age: int = 20, n: int = 2, view: str = "people") -> DataFrame:
    """``(pos, id, name, age)`` of the n oldest people aged ``min_age`` or more, answered in SQL.

    The parsed records are registered as the temporary view ``view``.
    """
    statement = OLDEST_ADULTS_SQL.format(view=view, min_age=int(min_age), n=int(n))
    return query(lines.sparkSession, statement, **{view: people(lines)})


def _score_order() -> list[Column]:
    return [F.desc_nulls_last("score"), F.asc_nulls_last("age"), F.asc("id")]


def multi_key_sort(scored: DataFrame) -> DataFrame:
    """``(pos, id, name, score, age)``: every row with its position by score desc, age asc, id asc.

    NULL scores and ages sort after all values.  Positions are computed in
    parallel (see :func:`loglens.operators.ranking.with_global_position`).
    """
    ranked = with_global_position(scored.select("id", "name", "score", "age"), _score_order())
    return ranked.select("pos", "id", "name", "score", "age")


def top_scored(scored: DataFrame, n: int = 10) -> DataFrame:
    """``(pos, id, name, score, age)``: the first n rows of the same order."""
    return top_n(scored, _score_order(), n).select("pos", "id", "name", "score", "age")


# --- entry points over a folder of input tables ------------------------------------------------


def run_person_record_parse(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None, on_error: str = "drop"
) -> DataFrame:
    """Valid typed people ``(id, name, age)``; reads ``person_lines`` from ``data_dir``.

    ``rejects_path`` gets the invalid lines; ``on_error="fail"`` fails on the first.
    """
    return person_records(read_table(spark, data_dir, PERSON_TABLE), on_error).keep_rejects(rejects_path)


def run_age_filter(spark: SparkSession, data_dir: str, min_age: int = 20) -> DataFrame:
    """Rows with ``column >= threshold`` (inclusive), all columns kept; reads ``person_lines`` from ``data_dir``.
    """
    return at_least(people(read_table(spark, data_dir, PERSON_TABLE)), "age", min_age)


def run_oldest_adults_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pos, id, name, age)`` of the n oldest people aged ``min_age`` or more, answered in SQL; reads
    ``person_lines`` from ``data_dir``.
    """
    return oldest_adults_sql(read_table(spark, data_dir, PERSON_TABLE))


def run_people_multi_key_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pos, id, name, score, age)``: every row with its position by score desc, age asc, id asc; reads
    ``scored_people`` from ``data_dir``.
    """
    return multi_key_sort(read_table(spark, data_dir, SCORED_TABLE))


def run_top_scored_people(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``(pos, id, name, score, age)``: the first n rows of the same order; reads ``scored_people`` from
    ``data_dir``.
    """
    return top_scored(read_table(spark, data_dir, SCORED_TABLE), n)
