"""Malformed lines of the raw logs and record files, gathered for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import written
from loglens.sources.layouts import cell_events, delimited_records, person_records, visit_records
from loglens.sources.lines import read_table


def rejected_lines(visits: DataFrame, cells: DataFrame, people: DataFrame, access: DataFrame, stations: DataFrame) -> DataFrame:
    """``(source, file, line, reason)`` for every line that its job's parser sets aside.

    ``reason`` is ``fields`` where a line has too few fields, else ``value``.
    ``file`` names the cell log a line came from.  Repeated lines are kept.
    """
    found = {
        "visit_log": visit_records(visits).rejects,
        "cell_log": cell_events(cells).rejects,
        "person_lines": person_records(people).rejects,
        "access_log": delimited_records(access, "|", [(1, "ip", "string")]).rejects,
        "stations": delimited_records(stations, ",", [(2, "lat", "string")]).rejects,
    }
    result = None
    for source, rows in found.items():
        file = F.col("file") if "file" in rows.columns else F.lit(None)
        reason = F.when(F.col("reason") == "too_few_fields", "fields").otherwise("value")
        part = rows.select(F.lit(source).alias("source"), file.cast("string").alias("file"), "line", reason.alias("reason"))
        result = part if result is None else result.unionByName(part)
    return result


def run_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the malformed lines of all raw tables to a table of their own and returns it."""
    tables = [read_table(spark, data_dir, t) for t in ("visit_log", "cell_log", "person_lines", "access_log", "stations")]
    return written(rejected_lines(*tables), "rejected-lines")
