"""Visits of client addresses in the HTTP access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.ipv4 import ipv4_to_number
from loglens.functions.times import is_ts14, ts14_to_epoch_seconds
from loglens.operators.sessions import sessions
from loglens.plans.geoip import ACCESS_TABLE, access
from loglens.sources.lines import read_table


def visitor_sessions(acc: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(ip_num, started_at, ended_at, requests)``: each address's lines, cut where more than ``gap_minutes`` pass.

    The first 14 digits of a stamp are its UTC time.  Lines without a valid time
    or address are left out; repeated lines count each time.
    """
    time = F.substring("stamp", 1, 14)
    valid = acc.where(is_ts14(time)).select(ipv4_to_number("ip").alias("ip_num"), ts14_to_epoch_seconds(time).alias("at"))
    found = sessions(valid.where("ip_num IS NOT NULL"), "ip_num", "at", gap_minutes * 60)
    start, end = (F.timestamp_seconds(x).alias(name) for x, name in (("first", "started_at"), ("last", "ended_at")))
    return found.select("ip_num", start, end, F.col("n").alias("requests"))


def run_visitor_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of every address; reads ``access_log`` from ``data_dir``."""
    return visitor_sessions(access(read_table(spark, data_dir, ACCESS_TABLE)), gap_minutes)
