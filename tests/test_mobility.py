"""Dwell per subscriber and station, ranking, station joins and cell-log parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.plans import mobility
from tests.helpers import bag, lines_df

# Ten stays of two subscribers (aliases U1, U2) at three stations (A, B, C) on
# one day; each stay is an attach (type 1) and a detach (type 0).
STAYS = [
    ("U1", "A", "082400", "170000"),
    ("U1", "B", "075100", "081300"),
    ("U1", "B", "175000", "220000"),
    ("U1", "C", "081200", "081900"),
    ("U1", "C", "171000", "171600"),
    ("U2", "A", "082500", "180000"),
    ("U2", "B", "075000", "081000"),
    ("U2", "B", "182000", "230000"),
    ("U2", "C", "081100", "082000"),
    ("U2", "C", "180500", "181500"),
]
DAY = "20160327"
STATION_LINES = ["B,116.304864,40.050645,6", "C,116.303955,40.041935,6", "A,116.296302,40.032296,6"]


def _event_lines(stays=STAYS):
    out = []
    for mobile, station, start, end in stays:
        out.append(f"{mobile},{DAY}{start},{station},1")
        out.append(f"{mobile},{DAY}{end},{station},0")
    return out


def _events(spark, lines):
    return mobility.events(lines_df(spark, lines, file="log.txt"))


def _stations(spark, lines=STATION_LINES):
    return mobility.stations(lines_df(spark, lines))


def test_dwell_packed_and_seconds(spark):
    ev = _events(spark, _event_lines())
    packed = {(r.mobile, r.station_id): r.dwell for r in mobility.dwell_packed(ev).collect()}
    seconds = {(r.mobile, r.station_id): r.dwell for r in mobility.dwell_seconds(ev).collect()}
    assert packed == {
        ("U1", "A"): 87600, ("U1", "B"): 51200, ("U1", "C"): 1300,
        ("U2", "A"): 97500, ("U2", "B"): 54000, ("U2", "C"): 1900,
    }
    assert seconds == {
        ("U1", "A"): 30960, ("U1", "B"): 16320, ("U1", "C"): 780,
        ("U2", "A"): 34500, ("U2", "B"): 18000, ("U2", "C"): 1140,
    }


def test_top_two_stations(spark):
    ev = _events(spark, _event_lines())
    top = sorted(tuple(r) for r in mobility.top_dwell_stations(ev, 2).collect())
    assert top == [("U1", "A", 87600, 1), ("U1", "B", 51200, 2), ("U2", "A", 97500, 1), ("U2", "B", 54000, 2)]
    located = sorted(tuple(r) for r in mobility.top_dwell_located(ev, _stations(spark), 2).collect())
    assert located[0] == ("U1", "A", 87600, "116.296302", "40.032296", 1)
    nested = {r.mobile: [tuple(x) for x in r.top] for r in mobility.top_dwell_nested(ev, 2).collect()}
    assert nested["U2"] == [(1, "A", 97500), (2, "B", 54000)]


def test_packed_and_seconds_rank_differently(spark):
    lines = _event_lines([("U", "X", "085900", "090100"), ("U", "Y", "080000", "084000")])
    ev = _events(spark, lines)
    packed = [r.station_id for r in mobility.top_dwell_stations(ev, 2).orderBy("rnk").collect()]
    seconds = [r.station_id for r in mobility.top_dwell_seconds(ev, 2).orderBy("rnk").collect()]
    assert packed == ["X", "Y"]  # 4200 > 4000 as packed numbers
    assert seconds == ["Y", "X"]  # 2400 s > 120 s


def test_lone_attach_and_other_event_types(spark):
    lines = ["U,20160327082400,A,1", "U,20160327090000,B,1", "U,20160327100000,B,2", "V,20160327100000,B,1 "]
    ev = _events(spark, lines)
    packed = {(r.mobile, r.station_id): r.dwell for r in mobility.dwell_packed(ev).collect()}
    seconds = {(r.mobile, r.station_id): r.dwell for r in mobility.dwell_seconds(ev).collect()}
    assert packed[("U", "A")] == -20160327082400
    assert seconds[("U", "A")] is None
    assert packed[("U", "B")] == 10000  # type 2 is a detach
    assert seconds[("U", "B")] == 3600
    assert packed[("V", "B")] == 20160327100000  # "1 " with a space is not an attach
    unbalanced = {(r.mobile, r.station_id): (r.attaches, r.detaches) for r in mobility.unbalanced_stays(ev).collect()}
    assert unbalanced == {("U", "A"): (1, 0), ("V", "B"): (0, 1)}
    top = {(r.mobile, r.rnk): (r.station_id, r.dwell) for r in mobility.top_dwell_seconds(ev, 2).collect()}
    assert top[("U", 1)] == ("B", 3600) and top[("U", 2)] == ("A", None)  # NULL ranks last


def test_join_happens_before_ranking(spark):
    ev = _events(spark, _event_lines())
    without_a = _stations(spark, STATION_LINES[:2])
    located = {(r.mobile, r.rnk): r.station_id for r in mobility.top_dwell_located(ev, without_a, 2).collect()}
    assert located == {("U1", 1): "B", ("U1", 2): "C", ("U2", 1): "B", ("U2", 2): "C"}
    doubled = _stations(spark, STATION_LINES + ["A,116.3,40.1,6"])
    top = sorted(tuple(r) for r in mobility.top_dwell_located(ev, doubled, 2).where("mobile = 'U2'").collect())
    assert [t[1] for t in top] == ["A", "A"]
    assert [t[3] for t in top] == ["116.296302", "116.3"]  # ties broken by lon
    assert mobility.dwell_located(ev, doubled).count() == 6 + 2


def test_dwell_sum_is_exact_beyond_bigint_partials(spark):
    # 460,000 attaches and as many detaches one second later: a running BIGINT
    # sum over the attaches alone would pass -9.2e18, the exact total is 460,000.
    n = 460_000
    rows = spark.range(2 * n).select(
        F.lit("file").alias("file"),
        F.concat(
            F.lit("U,"),
            F.when(F.col("id") < n, F.lit("20160327082400")).otherwise(F.lit("20160327082401")),
            F.lit(",S,"),
            F.when(F.col("id") < n, F.lit("1")).otherwise(F.lit("0")),
        ).alias("line"),
    ).coalesce(1)
    assert [tuple(r) for r in mobility.dwell_packed(mobility.events(rows)).collect()] == [("U", "S", n)]


def test_dwell_ignores_row_order_and_partitioning(spark):
    ev = _events(spark, _event_lines() * 3)
    shuffled = ev.orderBy(F.rand(7)).repartition(5)
    assert bag(mobility.dwell_packed(ev)) == bag(mobility.dwell_packed(shuffled))
    assert bag(mobility.top_dwell_stations(ev, 2)) == bag(mobility.top_dwell_stations(shuffled, 2))


def test_cell_log_quarantine(spark):
    lines = [
        "U,20160327082400,A,1",
        "U,20160327082400,A",  # three fields
        "U,2016-03-27 08:24,A,1",  # bad time
        "U,20161327082400,A,1",  # month 13
        "",
        "U,20160327082400,A,1,extra",
    ]
    parsed = mobility.parse_events(lines_df(spark, lines, file="s.log"))
    assert parsed.rows.count() == 2
    reasons = sorted(r.reason for r in parsed.rejects.collect())
    assert reasons == ["bad_time", "bad_time", "too_few_fields", "too_few_fields"]
    assert {r.file for r in parsed.rejects.collect()} == {"s.log"}


def test_cell_log_fail_mode(spark):
    import pytest

    parsed = mobility.parse_events(lines_df(spark, ["U,20160327082400,A,1", "broken"], file="s.log"), on_error="fail")
    with pytest.raises(Exception, match="too_few_fields"):
        parsed.rows.collect()


def test_station_checks(spark):
    ev = _events(spark, _event_lines() + ["U3,20160327082400,Z,1", "U4,20160327082400,Z,0"])
    st = _stations(spark, STATION_LINES + ["A,1,2,6", "", "Q , 1 , 2 ,6"])
    unknown = [tuple(r) for r in mobility.unknown_stations(ev, st).collect()]
    assert unknown == [("Z", 2, 2)]
    dups = [tuple(r) for r in mobility.duplicate_stations(st).collect()]
    assert dups == [("A", 2, 2)]
    assert ("Q ", " 1 ", " 2 ") in [tuple(r) for r in st.collect()]  # spaces kept
    totals = {r.station_id: (r.seconds, r.subscribers) for r in mobility.station_dwell_totals(ev, st).collect()}
    assert totals["B"] == (16320 + 18000, 2)
