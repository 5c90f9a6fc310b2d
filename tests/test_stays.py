"""Stays, sessions, moves and keywords on small cases. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.operators.sessions import sessions
from loglens.plans import mobility, stays, words
from tests.helpers import lines_df

DAY = "202603"


def events(spark, *lines):
    return mobility.events(lines_df(spark, lines, file="f"))


def seconds(text):
    return int(dt.datetime.strptime(text, "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc).timestamp())



def rows(df):
    return sorted(map(tuple, df.collect()))


def stays_by_stack(lines):
    out, grouped = [], defaultdict(set)
    for mobile, ts, station, kind in lines:
        grouped[mobile, station].add((ts, kind != "1", kind))
    for (mobile, station), own in grouped.items():
        opened = []
        for ts, detach, _ in sorted(own):
            if not detach:
                opened.append(ts)
            elif opened:
                out.append((mobile, station, seconds(opened.pop()), seconds(ts)))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_stays_match_a_stack(spark, seed):
    rng = random.Random(seed)
    lines = [
        (rng.choice("ab"), f"{DAY}02{rng.randint(0, 3):02}{rng.randint(0, 9):02}00", rng.choice("XY"), rng.choice(["1", "1", "0", "0", "2"]))
        for _ in range(150)
    ]
    lines += lines[:10]
    assert rows(stays.stays(events(spark, *map(",".join, lines)))) == stays_by_stack(lines)


def test_presence_covers_every_hour_of_nested_stays(spark):
    lines = [
        f"m,{DAY}02235959,S,1", f"m,{DAY}03010000,S,1", f"m,{DAY}03010000,S,0", f"m,{DAY}03020000,S,0",
        f"n,{DAY}03023000,S,0", f"n,{DAY}03024000,S,1", f"o,{DAY}03010500,S,1", f"o,{DAY}03010600,S,0",
    ]
    got = stays.station_hourly_presence(events(spark, *lines)).select("station_id", F.unix_seconds("hour"), "subscribers")
    hours = (f"{DAY}02230000", 1), (f"{DAY}03000000", 1), (f"{DAY}03010000", 2), (f"{DAY}03020000", 1)
    assert rows(got) == [("S", seconds(h), n) for h, n in hours]


def test_presence_counts_a_subscriber_once_over_overlapping_and_neighbouring_stays(spark):
    lines = [
        f"m,{DAY}02080000,S,1", f"m,{DAY}02110000,S,0", f"m,{DAY}02113000,S,1", f"m,{DAY}02123000,S,0",
        f"n,{DAY}02100000,S,1", f"n,{DAY}02100000,S,1", f"n,{DAY}02101000,S,0", f"n,{DAY}02150000,S,1", f"n,{DAY}02150000,S,0",
    ]
    got = stays.station_hourly_presence(events(spark, *lines)).select("station_id", F.hour("hour"), "subscribers")
    assert rows(got) == [("S", 8, 1), ("S", 9, 1), ("S", 10, 2), ("S", 11, 1), ("S", 12, 1), ("S", 15, 1)]


@pytest.mark.parametrize("job", [stays.station_hourly_presence, stays.station_peak_load])
def test_no_task_holds_a_table_of_all_subscribers(spark, job):
    plan = job(events(spark, f"m,{DAY}02080000,S,1"))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and not re.search(r"Aggregate\(keys=\[[^\]]*mobile", plan), plan


def test_home_and_work_of_stays_over_days(spark):
    st = mobility.stations(lines_df(spark, ["B,2,3,6", "B,1,9,6"]))
    lines = [f"m,{DAY}02070000,B,1", f"m,{DAY}04090000,B,0", f"m,{DAY}02080000,A,1", f"m,{DAY}02200000,A,0", f"m,{DAY}03080000,A,1", f"m,{DAY}03210000,A,0"]
    got = stays.home_work_stations(events(spark, *lines), st)
    assert rows(got) == [("m", "home", "B", 25 * 3600, "1", "9"), ("m", "work", "B", 25 * 3600, "1", "9")]
    tie = [f"m,{DAY}02100000,{s},{k}" if k == "1" else f"m,{DAY}02110000,{s},{k}" for s in "DC" for k in "10"]
    assert rows(stays.home_work_stations(events(spark, *tie), st)) == [("m", "work", "C", 3600, None, None)]


def test_moves_go_on_over_days_and_ignore_order_and_repeats(spark):
    lines = [f"m,{DAY}02100000,A,1", f"m,{DAY}02100000,B,1", f"m,{DAY}05100000,A,1", f"m,{DAY}05100001,A,1", f"m,{DAY}06100000,B,1", f"n,{DAY}06100000,A,1", f"n,{DAY}06100001,B,1", f"n,{DAY}06100002,C,0"]
    want = [("A", "B", 3, 2), ("B", "A", 1, 1)]
    assert rows(stays.station_moves(events(spark, *lines))) == want
    assert rows(stays.station_moves(events(spark, *reversed(lines + lines[:5])))) == want


def test_neighbouring_attaches_match_a_walk(spark):
    rng = random.Random(6)
    lines = [(rng.choice(["m", "n", ""]), f"{DAY}{rng.randint(2, 5):02}{rng.randint(0, 23):02}0000", rng.choice(["A", "B", "C", ""]), rng.choice("110")) for _ in range(200)]
    lines += lines[:30] + [("once", f"{DAY}02000000", "A", "1")] * 2
    want = []
    for mobile in {line[0] for line in lines}:
        own = sorted({(int(ts), station) for m, ts, station, kind in lines if m == mobile and kind == "1"})
        want += [(mobile, *pair) for pair in zip(own, own[1:])]
    assert rows(stays.neighbouring_attaches(events(spark, *map(",".join, lines)))) == sorted(want)
    assert rows(stays.neighbouring_attaches(events(spark))) == []


def test_attaches_are_read_and_shuffled_once_to_find_neighbours(spark):
    pairs = stays.neighbouring_attaches(events(spark, f"m,{DAY}02100000,A,1", f"m,{DAY}03100000,B,1"))
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # One shuffle by subscriber and day, which is used twice, and one of the days' ends.
    assert len(re.findall(r"[-:] Exchange", plan)) == 2 and "ReusedExchange" in plan, plan


def test_sessions_match_a_walk_in_time_order(spark):
    rng = random.Random(5)
    table = [(rng.choice("ab"), rng.randint(-200_000, 400_000)) for _ in range(400)]
    want = []
    for key in "ab":
        for t in sorted(t for k, t in table if k == key):
            if want and want[-1][0] == key and t - want[-1][2] <= 900:
                want[-1][2:] = [t, want[-1][3] + 1]
            else:
                want.append([key, t, t, 1])
    got = sessions(spark.createDataFrame(table, "k string, t long"), "k", "t", 900)
    assert rows(got) == sorted(map(tuple, want))


def test_keywords_weigh_rare_words(spark):
    table = [("a", "x x  y"), ("a", "é"), ("b", "x"), ("c", "  "), ("b", "x y\tz")]
    got = words.corpus_keywords(spark.createDataFrame(table, "file string, line string"), 2)
    rare, common = round(math.log(3), 6), round(2 * math.log(1.5), 6)
    assert rows(got) == [("a", 1, "y", 1, rare), ("a", 2, "é", 1, rare), ("b", 1, "y\tz", 1, rare), ("b", 2, "x", 2, common)]


def test_impossible_moves_match_a_walk(spark):
    rng = random.Random(4)
    places = {"A": [(116.0, 40.0)], "B": [(116.3, 40.0), (121.5, 31.2)], "C": [(121.0, 31.0)], "D": [(-73.9, 40.7)]}
    listed = [f"{s},{lon} ,{lat},6" for s, own in places.items() for lon, lat in own] + ["E,12,,6", "F,1e1,2,6", "A,116.0,40.0,6", ""]
    lines = [(rng.choice("mn"), f"{DAY}{rng.randint(2, 4):02}{rng.randint(0, 23):02}{rng.choice(['0000', '3000'])}", rng.choice("ABCDEFG"), rng.choice("110")) for _ in range(200)]
    lines += lines[:20]

    def distance(a, b):
        (lon1, lat1), (lon2, lat2) = (tuple(map(math.radians, x)) for x in (a, b))
        cos = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
        return 6371 * math.acos(min(1, cos))

    expected = {}
    for mobile in "mn":
        own = sorted({(ts, station) for m, ts, station, kind in lines if m == mobile and kind == "1" and station in places})
        for (t1, a), (t2, b) in zip(own, own[1:]):
            km = min(distance(x, y) for x in places[a] for y in places[b]) if a != b else 0
            if km > 20 and km > 1000 * (seconds(t2) - seconds(t1)) / 3600:
                expected[mobile, a, seconds(t1), b, seconds(t2)] = km
    found = stays.impossible_moves(events(spark, *map(",".join, lines)), mobility.stations(lines_df(spark, listed)))
    found = found.select("mobile", "from_station", F.unix_seconds("from_at"), "to_station", F.unix_seconds("to_at"), "km").collect()
    assert len(found) == len(expected) > 20
    assert {tuple(r)[:5]: pytest.approx(r.km, abs=1e-3) for r in found} == expected


def test_impossible_moves_shuffle_attaches_once_and_pass_over_unknown_stations(spark):
    st = mobility.stations(lines_df(spark, ["A,116,40,6", "B,121,31,6", "D,,31,6"]))
    # A comes just before midnight and B just after it, with repeated lines and stations without a position between.
    lines = [f"m,{DAY}02235900,A,1", f"m,{DAY}02235930,D,1", f"m,{DAY}03000000,C,1", f"m,{DAY}03000100,B,1", f",{DAY}03000100,B,1"]
    moves = stays.impossible_moves(events(spark, *lines, *lines), st).select("mobile", "from_station", "to_station")
    assert rows(moves) == [("m", "A", "B")]
    plan = moves._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"[-:] Exchange hashpartitioning\(mobile", plan)) == 2 and "ReusedExchange" in plan, plan


def test_peak_load_counts_each_subscriber_once(spark):
    lines = [
        # Two overlapping stays of one subscriber, another one over midnight, and a stay of no length.
        f"m,{DAY}02230000,S,1", f"m,{DAY}02231000,S,1", f"m,{DAY}02232000,S,0", f"m,{DAY}03010000,S,0",
        f"n,{DAY}02235959,S,1", f"n,{DAY}03020000,S,0", f"o,{DAY}03003000,S,1", f"o,{DAY}03003000,S,0",
        # One leaves as the next arrives; an attach that never ends doesn't count.
        f"m,{DAY}02100000,T,1", f"m,{DAY}02110000,T,0", f"n,{DAY}02110000,T,1", f"n,{DAY}02120000,T,0", f"o,{DAY}02100000,T,1",
        f"o,{DAY}02100000,U,1", f"o,{DAY}02100000,U,0",
    ]
    got = stays.station_peak_load(events(spark, *lines)).select("station_id", "subscribers", F.unix_seconds("peak_at"))
    assert rows(got) == [("S", 2, seconds(f"{DAY}02235959")), ("T", 1, seconds(f"{DAY}02100000"))]
