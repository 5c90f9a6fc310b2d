"""Column expressions: tokens, hosts, IPv4 numbers and 14-digit times."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.functions import is_ts14, ts14_to_epoch_seconds, url_host


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "url, host",
    [
        ("http://A.Ex.com:80/p?q#f", "A.Ex.com"),
        ("http://u:p@a.com/x", "a.com"),  # made-up user info for the test
        ("http://[::1]:80/x", "[::1]"),
        ("http://a.com/a b", "a.com"),
        ("http://a_b.com/x", "a_b.com"),
        ("a.com/x", None),
        ("foo://a.com/x", "a.com"),
        ("http:///path", None),
        ("https://198.51.100.7/holfen/darvo.jpg?sid=1", "198.51.100.7"),
        ("", None),
    ],
)
def test_url_host(spark, url, host):
    assert _one(spark, url_host, url) == host


@pytest.mark.parametrize(
    "text, valid, seconds",
    [
        ("20160327082400", True, 1459067040),
        ("20260302000933", True, 1772410173),
        ("20261332000933", False, None),
        ("20260230000000", False, None),
        ("20260302240000", False, None),
        ("2026-03-05 10:11", False, None),
        ("2026030200093", False, None),
        ("202603020009330", False, None),
        ("20240229120000", True, 1709208000),
        ("20230229120000", False, None),
        ("20000229000000", True, 951782400),
        ("19000229000000", False, None),
        ("20260431000000", False, None),
        ("20261231235959", True, 1798761599),
        ("20260101236000", False, None),
    ],
)
def test_ts14(spark, text, valid, seconds):
    assert _one(spark, is_ts14, text) is valid
    assert _one(spark, ts14_to_epoch_seconds, text) == seconds


def test_ts14_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert _one(spark, ts14_to_epoch_seconds, "20160327082400") == 1459067040
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)



def test_numeric_ts14_seconds_agree_with_the_parser(spark):
    from loglens.functions.times import ts14_number_to_epoch_seconds

    # Every minute-of-day pattern over a range of dates, leap days included.
    days = spark.range(0, 30000).select(
        F.date_format(
            F.timestamp_seconds(F.lit(946684800) + F.col("id") * 86400 * 3 + (F.col("id") % 86400)),
            "yyyyMMddHHmmss",
        ).alias("text")
    )
    checked = days.withColumn("number", F.col("text").cast("bigint")).select(
        ts14_to_epoch_seconds("text").alias("parsed"),
        ts14_number_to_epoch_seconds("number").alias("numeric"),
    )
    assert checked.where("parsed IS NULL OR parsed <> numeric").count() == 0
