"""Small cases with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import uuid

from pyspark.sql import functions as F

from loglens.plans import  mobility, people, rejects, weblog
from tests.helpers import lines_df

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def rule(lo, hi, province, city):
    return "|".join(["a", "b", str(lo), str(hi), "asia", "c", province, city, "", "isp", "1", "C", "CC", "1.0", "2.0"])


# 1.0.1.0 lies in P/x, 1.0.2.0 in P/y and 1.0.3.0 in a rule without a province.
RULES = [rule(16777472, 16777727, "P", "x"), rule(16777728, 16777983, "P", "y"), rule(16777984, 16778239, "", "z")]


def cells(spark, *lines):
    return mobility.events(lines_df(spark, lines, file="f"))


def test_host_layout_keeps_empty_urls(spark, tmp_dir):
    lines = ["20260302000000\thttp://A.b:8/x\tmore", "20260302000001\t", "2026\thttp://a.b/", "20260302000002"]
    got = weblog.write_visits_by_host(lines_df(spark, lines), tmp_dir + "/out")
    assert rows(got) == rows(spark.createDataFrame([(20260302000000, "http://A.b:8/x", "A.b"), (20260302000001, "", None)], "a long, b string, c string"))


def test_station_layout_keeps_empty_ids(spark, tmp_dir):
    ev = cells(spark, "18600000001,20260302000000,,1", "18600000001,20260302000001,007,0")
    assert rows(mobility.write_events_by_station(ev, tmp_dir + "/out")) == rows(ev.select("mobile", "ts14", "station_id", "event_type"))


def test_hourly_visits(spark):
    lines = ["20260302005959\thttp://a/1", "20260302005900\thttp://a/2", "20260302010000\thttp://a/1", "20261399000000\thttp://a/1", "20260302010000\tno host"]
    got = weblog.hourly_visits_per_host(lines_df(spark, lines)).select("host", F.unix_seconds("hour"), "cnt")
    midnight = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp())
    assert rows(got) == [("a", midnight, 2), ("a", midnight + 3600, 1)]


def test_signed_time_and_paired_time(spark):
    ev = cells(spark, "m,20260302000000,A,1", "m,20260302000130,A,0", "m,20260302000200,B,1", "m,20260302000200,C,2")
    signed = {(r["station_id"], r["event_type"]): r["signed_time"] for r in mobility.signed_time(ev).collect()}
    assert signed == {("A", "1"): -20260302000000, ("A", "0"): 20260302000130, ("B", "1"): -20260302000200, ("C", "2"): 20260302000200}
    paired = mobility.subscriber_paired_time(ev).collect()
    assert len(paired) == 1 and 90 in tuple(paired[0])


def test_top_located_stations_nested(spark):
    ev = cells(spark, "m,20260302000000,A,1", "m,20260302000100,A,0", "m,20260302000000,B,1", "m,20260302000200,B,0", "m,20260302000000,X,1", "m,20260302000900,X,0")
    st = mobility.stations(lines_df(spark, ["A,1.0,2.0,6", "B,3.0,4.0,6"]))
    (row,) = mobility.top_dwell_located_nested(ev, st).collect()
    assert [s["station_id"] for s in row["top"]] == ["B", "A"]
    assert row["top"][0]["lon"] == "3.0"


def test_every_line_is_valid_or_rejected(spark, tmp_dir):
    visits = lines_df(spark, ["20260302000000\thttp://a/", "bad", "x\thttp://a/", "20260302000000\t"])
    cell = lines_df(spark, ["m,20260302000000,A,1", "m,20261399000000,A,1", "m,1"], file="f1")
    persons = lines_df(spark, ["1,Ann,20", "1,Ann,20\r", "1,Ann"])
    logs, stations = lines_df(spark, ["s|1.1.1.1|h|", "s"]), lines_df(spark, ["A,1,2,6", ""])
    got = rows(rejects.rejected_lines(visits, cell, persons, logs, stations))
    assert got == rows(spark.createDataFrame([
        ("visit_log", None, "bad", "fields"), ("visit_log", None, "x\thttp://a/", "value"), ("visit_log", None, "20260302000000\t", "value"),
        ("cell_log", "f1", "m,20261399000000,A,1", "value"), ("cell_log", "f1", "m,1", "fields"),
        ("person_lines", None, "1,Ann,20\r", "value"), ("person_lines", None, "1,Ann", "fields"),
        ("access_log", None, "s", "fields"), ("stations", None, "", "fields"),
    ], "a string, b string, c string, d string"))
    persons.write.parquet(tmp_dir + "/person_lines.parquet")
    assert people.run_person_record_parse(spark, tmp_dir, rejects_path=tmp_dir + "/rejects").count() == 1
    assert rows(spark.read.parquet(tmp_dir + "/rejects").select("line", "reason")) == [("1,Ann", "too_few_fields"), ("1,Ann,20\r", "bad_age")]
