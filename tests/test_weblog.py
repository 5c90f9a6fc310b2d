"""Web visit log jobs on hand-made lines, checked against a plain Python count."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from loglens.functions.urls import URL_HOST_PATTERN
from loglens.operators.ranking import top_k_per_group
from loglens.plans import weblog
from tests.helpers import bag, lines_df

T = "20260302000933"
LINES = [
    f"{T}\thttp://a.example/x",
    f"{T}\thttp://a.example/x",  # duplicate line: a second visit
    f"{T}\thttp://a.example/y",
    f"{T}\thttp://a.example/y?q=1#f",
    f"{T}\thttp://a.example/z",
    f"{T}\thttp://A.example/x",  # differs only in case: another host
    f"{T}\thttp://u:pw@b.example:8080/p",  # made-up user info for the test
    f"{T}\thttp://b.example/p q",
    f"{T}\thttp://[2001:db8::1]:80/v6",
    f"{T}\thttp://img_cdn.example/i.png",
    f"{T}\ta.example/no-scheme",
    f"{T} http://space.example/instead-of-tab",
    "2026-03-05 10:11:12\thttp://c.example/bad-time",
    f"{T}\thttp://c.example/extra\tthird",
    "",
    "   ",
    f"{T}\t",
]


def _python_counts():
    import re

    counts = Counter()
    for line in LINES:
        parts = line.split("\t")
        if len(parts) < 2:
            continue
        m = re.match(URL_HOST_PATTERN, parts[1])
        if m and m.group(1):
            counts[(parts[1], m.group(1))] += 1
    return counts


def test_url_visit_counts_match_python(spark):
    got = {(r.url, r.host): r.cnt for r in weblog.url_visit_counts(lines_df(spark, LINES)).collect()}
    assert got == dict(_python_counts())
    assert got[("http://a.example/x", "a.example")] == 2
    assert got[("http://c.example/bad-time", "c.example")] == 1  # time is not checked when counting
    assert ("http://u:pw@b.example:8080/p", "b.example") in got


def test_top_urls_per_host(spark):
    rows = sorted(tuple(r) for r in weblog.top_urls_per_host(lines_df(spark, LINES), 3).collect())
    a_rows = [r for r in rows if r[0] == "a.example"]
    assert a_rows == [
        ("a.example", "http://a.example/x", 2, 1),
        ("a.example", "http://a.example/y", 1, 2),  # ties by URL in binary order
        ("a.example", "http://a.example/y?q=1#f", 1, 3),
    ]
    assert ("A.example", "http://A.example/x", 1, 1) in rows
    assert {r[0] for r in rows} == {"a.example", "A.example", "b.example", "[2001:db8::1]", "img_cdn.example", "c.example"}


def test_listed_hosts(spark):
    df = lines_df(spark, LINES)
    hosts = ["a.example", "img_cdn.example", "absent.example"]
    rows = weblog.top_urls_for_listed_hosts(df, hosts, 3).collect()
    assert {r.host for r in rows} == {"a.example", "img_cdn.example"}
    as_table = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert bag(weblog.top_urls_for_listed_hosts(df, as_table, 3)) == bag(weblog.top_urls_for_listed_hosts(df, hosts, 3))
    allowed = {r.url for r in weblog.host_allow_list(df, hosts).collect()}
    assert allowed == {"http://a.example/x", "http://a.example/y", "http://a.example/y?q=1#f", "http://a.example/z", "http://img_cdn.example/i.png"}


def test_host_aggregates(spark):
    df = lines_df(spark, LINES)
    totals = {r.host: (r.cnt, r.urls) for r in weblog.host_visit_totals(df).collect()}
    assert totals["a.example"] == (5, 4)
    assert {r.host: r.urls for r in weblog.distinct_urls_per_host(df).collect()}["b.example"] == 2
    top = [tuple(r) for r in weblog.top_hosts(df, 2).orderBy("pos").collect()]
    assert top == [(1, "a.example", 5), (2, "b.example", 2)]
    approx = {r.host: r.approx_urls for r in weblog.approx_distinct_urls_per_host(df).collect()}
    assert approx == {h: float(u) for h, (_, u) in totals.items()}
    assert sorted(r.host for r in weblog.distinct_hosts(df).collect()) == sorted(totals)
    overall = weblog.top_urls_overall(df, 3).orderBy("pos").collect()
    assert [r.url for r in overall] == ["http://a.example/x", "http://A.example/x", "http://[2001:db8::1]:80/v6"]


def test_nested_top_urls(spark):
    nested = {r.host: [tuple(x) for x in r.top] for r in weblog.top_urls_nested(lines_df(spark, LINES), 2).collect()}
    assert nested["a.example"] == [(1, "http://a.example/x", 2), (2, "http://a.example/y", 1)]


def test_visit_parse_quarantine(spark):
    parsed = weblog.parse_visits(lines_df(spark, LINES))
    rows = parsed.rows.collect()
    assert len(rows) == 12
    assert {r.host for r in rows if r.url == "a.example/no-scheme"} == {None}
    reasons = Counter(r.reason for r in parsed.rejects.collect())
    assert reasons == {"too_few_fields": 3, "bad_time": 1, "empty_url": 1}


def test_top_k_ignores_partitioning_and_plans_a_group_limit(spark):
    data = spark.range(2000).select(
        (F.col("id") % 7).cast("string").alias("host"),
        F.format_string("u%04d", F.col("id") % 50).alias("url"),
        (F.col("id") % 3).alias("cnt"),
    )
    order = [F.desc("cnt"), F.asc("url")]
    one = top_k_per_group(data.coalesce(1), "host", order, 3)
    many = top_k_per_group(data.repartition(9), "host", order, 3)
    assert bag(one) == bag(many)
    plan = weblog.top_urls_per_host(lines_df(spark, LINES))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_host_layout_keeps_rank_order_in_each_folder(spark, tmp_dir):
    import glob
    import os

    import pyarrow.parquet as pq

    lines = [f"{T}\thttp://h{i % 3}.example/p{j}" for i in range(3) for j in range(6) for _ in range(j + 1)]
    out = os.path.join(tmp_dir, "layout")
    back = weblog.write_top_urls_by_host(lines_df(spark, lines), out, 2)
    assert back.count() == 6
    folders = sorted(glob.glob(os.path.join(out, "host=*")))
    assert len(folders) == 3
    for folder in folders:
        ranks = []
        for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            ranks.extend(pq.read_table(f).column("rnk").to_pylist())
        assert ranks == sorted(ranks)


def test_top_k_clustered_keeps_groups_together_in_rank_order(spark):
    from loglens.operators.ranking import top_k_clustered

    data = spark.range(300).select(
        (F.col("id") % 5).cast("string").alias("host"),
        F.format_string("u%03d", F.col("id")).alias("url"),
        (F.col("id") % 7).alias("cnt"),
    )
    clustered = top_k_clustered(data, "host", [F.desc("cnt"), F.asc("url")], 2)
    parts = clustered.rdd.glom().collect()
    seen = {}
    for i, rows in enumerate(parts):
        for r in rows:
            assert seen.setdefault(r.host, i) == i  # every host in one partition
        for host in {r.host for r in rows}:
            assert [r.rnk for r in rows if r.host == host] == [1, 2]


def test_visit_parse_can_fail_on_the_first_bad_line(spark):
    import pytest

    parsed = weblog.parse_visits(lines_df(spark, [f"{T}\thttp://a.example/x", "2026-03-05 10:11:12\thttp://b/"]), "fail")
    with pytest.raises(Exception, match="invalid line \\(bad_time\\): 2026-03-05 10:11:12"):
        parsed.rows.collect()
    with pytest.raises(ValueError, match="on_error"):
        weblog.parse_visits(lines_df(spark, [f"{T}\thttp://a.example/x"]), "skip")


def test_rankings_reject_non_positive_sizes(spark):
    import pytest

    from loglens.operators.ranking import top_n

    df = lines_df(spark, LINES)
    with pytest.raises(ValueError, match="k must be at least 1"):
        weblog.top_urls_per_host(df, 0)
    with pytest.raises(ValueError, match="n must be at least 1"):
        top_n(df, [F.asc("line")], 0)
