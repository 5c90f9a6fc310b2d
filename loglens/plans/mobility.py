"""Mobility jobs over per-station cell logs: dwell per subscriber and station.

A cell log line is ``mobile,ts14,station_id,event_type``; type ``1`` is an
attach and anything else a detach.  Dwell comes in two units:

* ``packed``: the sum of ``-ts14`` for attaches and ``+ts14`` for detaches,
  with ts14 taken as a plain number.  Events are never paired, so a lone event
  leaves a huge value; this is the historical ranking measure and is kept
  exactly.
* ``seconds``: the same sum with ts14 read as a UTC time, which is the real
  time spent when attaches and detaches pair up, and NULL when their counts
  differ.

Sums are taken per (mobile, station_id) with a map-side partial aggregate, so
a subscriber with a large share of all events costs one partial row per task.
Joins with the station dimension happen after that aggregate, on far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import ts14_number_to_epoch_seconds
from loglens.operators.ranking import nest_ranked, top_k_per_group
from loglens.session import scratch_path
from loglens.sinks.files import read_written_layout, write_layout
from loglens.sources.layouts import Parsed, cell_events, station_positions
from loglens.sources.lines import read_table

CELL_TABLE = "cell_log"
STATION_TABLE = "stations"
EVENT_SCHEMA = "mobile STRING, ts14 BIGINT, event_type STRING, station_id STRING"

# ts14 is split into a high and a low part so that both partial sums stay far
# from the BIGINT limit (about 457,000 same-sign ts14 values would overflow a
# direct sum); the parts are combined exactly at the end.
_SPLIT = 10_000_000


def _is_attach() -> Column:
    return F.col("event_type") == "1"


def _sign() -> Column:
    return F.when(_is_attach(), F.lit(-1)).otherwise(F.lit(1))


def events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid typed events ``(file, mobile, ts14, station_id, event_type)``."""
    return cell_events(lines, on_error).rows


def parse_events(lines: DataFrame, on_error: str = "drop") -> Parsed:
    """Typed events and the quarantined invalid lines (with their file)."""
    return cell_events(lines, on_error)


def stations(lines: DataFrame) -> DataFrame:
    """Station positions ``(station_id, lon, lat)``, duplicates kept."""
    return station_positions(lines)


def signed_time(ev: DataFrame) -> DataFrame:
    """``(mobile, station_id, event_type, ts14, signed_time)``: attaches negative, others positive."""
    signed = F.when(_is_attach(), -F.col("ts14")).otherwise(F.col("ts14"))
    return ev.select("mobile", "station_id", "event_type", "ts14", signed.alias("signed_time"))


def dwell_packed(ev: DataFrame) -> DataFrame:
    """``(mobile, station_id, dwell)``: exact sum of signed ts14 values per pair."""
    high = F.sum(_sign() * F.expr(f"ts14 div {_SPLIT}")).alias("_high")
    low = F.sum(_sign() * F.expr(f"ts14 - (ts14 div {_SPLIT}) * {_SPLIT}")).alias("_low")
    sums = ev.groupBy("mobile", "station_id").agg(high, low)
    exact = F.col("_high").cast("decimal(38,0)") * _SPLIT + F.col("_low")
    return sums.select("mobile", "station_id", exact.cast("bigint").alias("dwell"))


def _pair_stats(ev: DataFrame) -> DataFrame:
    secs = ts14_number_to_epoch_seconds("ts14")
    return ev.groupBy("mobile", "station_id").agg(
        F.count(F.when(_is_attach(), 1)).alias("attaches"),
        F.count(F.when(~_is_attach(), 1)).alias("detaches"),
        F.sum(_sign() * secs).alias("_seconds"),
    )


def dwell_seconds(ev: DataFrame) -> DataFrame:
    """``(mobile, station_id, dwell)``: detach minus attach seconds, NULL when counts differ."""
    stats = _pair_stats(ev)
    dwell = F.when(F.col("attaches") == F.col("detaches"), F.col("_seconds"))
    return stats.select("mobile", "station_id", dwell.alias("dwell"))


def subscriber_paired_time(ev: DataFrame) -> DataFrame:
    """``(mobile, stations, seconds, unbalanced)`` per subscriber.

    ``stations`` counts the stations with events, ``seconds`` sums the paired
    time in seconds over them (NULL when none pairs up) and ``unbalanced``
    counts stations whose attaches and detaches differ.  Pairs are summed per
    (mobile, station_id) first, so a heavy subscriber is pre-aggregated before
    the second shuffle.
    """
    stats = _pair_stats(ev)
    paired = F.when(F.col("attaches") == F.col("detaches"), F.col("_seconds"))
    return stats.groupBy("mobile").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(paired).alias("seconds"),
        F.count(F.when(F.col("attaches") != F.col("detaches"), 1)).alias("unbalanced"),
    )


def unbalanced_stays(ev: DataFrame) -> DataFrame:
    """``(mobile, station_id, attaches, detaches)`` for pairs whose counts differ."""
    stats = _pair_stats(ev)
    return stats.where(F.col("attaches") != F.col("detaches")).select(
        "mobile", "station_id", "attaches", "detaches"
    )


def locate(dwell: DataFrame, st: DataFrame) -> DataFrame:
    """Inner join with the station dimension: unknown stations drop, duplicate listings multiply."""
    return dwell.join(st, "station_id").select(
        "mobile", "station_id", "dwell", "lon", "lat"
    )


def dwell_located(ev: DataFrame, st: DataFrame) -> DataFrame:
    """``(mobile, station_id, dwell, lon, lat)`` with packed dwell."""
    return locate(dwell_packed(ev), st)


def _station_order() -> list[Column]:
    return [F.desc("dwell"), F.asc("station_id")]


def _located_order() -> list[Column]:
    return [F.desc("dwell"), F.asc("station_id"), F.asc("lon"), F.asc("lat")]


def top_dwell_stations(ev: DataFrame, k: int = 2) -> DataFrame:
    """``(mobile, station_id, dwell, rnk)``: each subscriber's k stations with largest packed dwell."""
    ranked = top_k_per_group(dwell_packed(ev), "mobile", _station_order(), k)
    return ranked.select("mobile", "station_id", "dwell", "rnk")


def top_dwell_located(ev: DataFrame, st: DataFrame, k: int = 2) -> DataFrame:
    """``(mobile, station_id, dwell, lon, lat, rnk)``: top k among known stations (join before rank)."""
    ranked = top_k_per_group(dwell_located(ev, st), "mobile", _located_order(), k)
    return ranked.select("mobile", "station_id", "dwell", "lon", "lat", "rnk")


def top_dwell_nested(ev: DataFrame, k: int = 2) -> DataFrame:
    """``(mobile, top)``: each subscriber's top k ``(rnk, station_id, dwell)`` in rank order."""
    return nest_ranked(top_dwell_stations(ev, k), "mobile", ["station_id", "dwell"])


def top_dwell_located_nested(ev: DataFrame, st: DataFrame, k: int = 2) -> DataFrame:
    """``(mobile, top)``: each subscriber's top k ``(rnk, station_id, dwell, lon, lat)``."""
    return nest_ranked(top_dwell_located(ev, st, k), "mobile", ["station_id", "dwell", "lon", "lat"])


def top_dwell_seconds(ev: DataFrame, k: int = 2) -> DataFrame:
    """``(mobile, station_id, dwell, rnk)`` by real seconds; NULL dwell ranks last."""
    order = [F.desc_nulls_last("dwell"), F.asc("station_id")]
    ranked = top_k_per_group(dwell_seconds(ev), "mobile", order, k)
    return ranked.select("mobile", "station_id", "dwell", "rnk")


def station_dwell_totals(ev: DataFrame, st: DataFrame) -> DataFrame:
    """``(station_id, lon, lat, seconds, subscribers)`` per station listing.

    ``seconds`` sums the paired (non-NULL) dwell of the station's subscribers,
    ``subscribers`` counts its distinct subscribers.  Totals are computed per
    station before joining the listings.
    """
    per_station = dwell_seconds(ev).groupBy("station_id").agg(
        F.sum("dwell").alias("seconds"), F.count(F.lit(1)).alias("subscribers")
    )
    return per_station.join(st, "station_id").select(
        "station_id", "lon", "lat", "seconds", "subscribers"
    )


def unknown_stations(ev: DataFrame, st: DataFrame) -> DataFrame:
    """``(station_id, events, subscribers)`` for logged stations missing from the dimension.

    The anti join runs first, against the distinct station ids, so only
    unknown stations' events are aggregated.
    """
    known = st.select("station_id").distinct()
    unknown = ev.join(known, "station_id", "left_anti")
    per_pair = unknown.groupBy("station_id", "mobile").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("station_id").agg(
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("subscribers")
    )


def duplicate_stations(st: DataFrame) -> DataFrame:
    """``(station_id, listings, positions)`` for stations listed more than once."""
    per_id = st.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(F.col("lon"), F.col("lat")).alias("positions"),
    )
    return per_id.where(F.col("listings") >= 2)


def write_events_by_station(ev: DataFrame, path: str) -> DataFrame:
    """Write events with one folder per station; return the rows read back."""
    rows = ev.select("mobile", "ts14", "station_id", "event_type")
    write_layout(rows, path, "station_id")
    back = read_written_layout(rows.sparkSession, path, EVENT_SCHEMA, "station_id")
    return back.select("mobile", "ts14", "station_id", "event_type")


# --- entry points over a folder of input tables ------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(read_table(spark, data_dir, CELL_TABLE))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations(read_table(spark, data_dir, STATION_TABLE))


def run_cell_log_parse(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None, on_error: str = "drop"
) -> DataFrame:
    """Valid typed cell events ``(file, mobile, ts14, station_id, event_type)``; reads ``cell_log`` from
    ``data_dir``.

    ``rejects_path`` gets the invalid lines; ``on_error="fail"`` fails on the first.
    """
    return cell_events(read_table(spark, data_dir, CELL_TABLE), on_error).keep_rejects(rejects_path)


def run_station_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station positions ``(station_id, lon, lat)``, duplicates kept; reads ``stations`` from ``data_dir``."""
    return _stations(spark, data_dir)


def run_signed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mobile, station_id, event_type, ts14, signed_time)``: attaches negative, others positive; reads
    ``cell_log`` from ``data_dir``.
    """
    return signed_time(_events(spark, data_dir))


def run_dwell_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mobile, station_id, dwell)``: exact sum of signed ts14 values per pair; reads ``cell_log`` from
    ``data_dir``.
    """
    return dwell_packed(_events(spark, data_dir))


def run_dwell_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mobile, station_id, dwell)``: detach minus attach seconds, NULL when counts differ; reads ``cell_log``
    from ``data_dir``.
    """
    return dwell_seconds(_events(spark, data_dir))


def run_dwell_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mobile, station_id, dwell, lon, lat)`` with packed dwell; reads ``cell_log`` and ``stations`` from
    ``data_dir``.
    """
    return dwell_located(_events(spark, data_dir), _stations(spark, data_dir))


def run_top_dwell_stations(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """``(mobile, station_id, dwell, rnk)``: each subscriber's k stations with largest packed dwell; reads
    ``cell_log`` and ``stations`` from ``data_dir``.
    """
    return top_dwell_stations(_events(spark, data_dir), k)


def run_top_dwell_located(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """``(mobile, station_id, dwell, lon, lat, rnk)``: top k among known stations (join before rank); reads
    ``cell_log`` and ``stations`` from ``data_dir``.
    """
    return top_dwell_located(_events(spark, data_dir), _stations(spark, data_dir), k)


def run_top_dwell_nested(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """``(mobile, top)``: each subscriber's top k ``(rnk, station_id, dwell)`` in rank order; reads ``cell_log``
    from ``data_dir``.
    """
    return top_dwell_nested(_events(spark, data_dir), k)


def run_top_dwell_located_nested(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """``(mobile, top)``: each subscriber's top k ``(rnk, station_id, dwell, lon, lat)``; reads ``cell_log`` and
    ``stations`` from ``data_dir``.
    """
    return top_dwell_located_nested(_events(spark, data_dir), _stations(spark, data_dir), k)


def run_top_dwell_seconds(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """``(mobile, station_id, dwell, rnk)`` by real seconds; NULL dwell ranks last; reads ``cell_log`` from
    ``data_dir``.
    """
    return top_dwell_seconds(_events(spark, data_dir), k)


def run_station_dwell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(station_id, lon, lat, seconds, subscribers)`` per station listing; reads ``cell_log`` and ``stations``
    from ``data_dir``.
    """
    return station_dwell_totals(_events(spark, data_dir), _stations(spark, data_dir))


def run_subscriber_paired_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mobile, stations, seconds, unbalanced)`` per subscriber; reads ``cell_log`` from ``data_dir``."""
    return subscriber_paired_time(_events(spark, data_dir))


def run_unbalanced_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(mobile, station_id, attaches, detaches)`` for pairs whose counts differ; reads ``cell_log`` from
    ``data_dir``.
    """
    return unbalanced_stays(_events(spark, data_dir))


def run_unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(station_id, events, subscribers)`` for logged stations missing from the dimension; reads ``cell_log``
    and ``stations`` from ``data_dir``.
    """
    return unknown_stations(_events(spark, data_dir), _stations(spark, data_dir))


def run_duplicate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(station_id, listings, positions)`` for stations listed more than once; reads ``stations`` from
    ``data_dir``.
    """
    return duplicate_stations(_stations(spark, data_dir))


def run_cell_log_by_station_layout(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write events with one folder per station; return the rows read back; reads ``cell_log`` from ``data_dir``.
    """
    return write_events_by_station(_events(spark, data_dir), out or scratch_path(spark, "events-by-station"))
