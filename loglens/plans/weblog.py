"""Web visit log jobs: URL and host counts, top URLs per host, host layouts.

Input is the raw visit log: one ``line`` per visit, ``ts14 <TAB> url``.  The
URL is counted as an exact string (query and fragment included) and its host
is the URL authority without user info or port, case kept.

Counting jobs aggregate by URL before extracting the host, so the host
pattern runs once per distinct URL instead of once per visit, and the partial
aggregate collapses a hot host's repeated URLs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import ts14_to_timestamp
from loglens.functions.urls import has_host, url_host_text
from loglens.operators.aggregates import count_by
from loglens.operators.joins import keep_keys
from loglens.operators.ranking import nest_ranked, top_k_clustered, top_k_per_group, top_n
from loglens.session import scratch_path
from loglens.sinks.files import read_written_layout, write_layout
from loglens.sources.layouts import Parsed, visit_records, visit_urls
from loglens.sources.lines import read_table

VISIT_TABLE = "visit_log"
VISIT_SCHEMA = "ts14 BIGINT, url STRING, host STRING"
RANKED_SCHEMA = "url STRING, cnt BIGINT, rnk INT, host STRING"


def _url_order():
    """Most visits first, ties by URL in binary order."""
    return [F.desc("cnt"), F.asc("url")]


def url_visit_counts(lines: DataFrame) -> DataFrame:
    """``(url, host, cnt)``: visits per distinct URL, for URLs with a host.

    The host pattern runs after the aggregate, once per distinct URL instead
    of once per visit.  A filter on the URL alone would be pushed below the
    aggregate by the optimizer, so the test is tied to the aggregated count.
    """
    counts = count_by(visit_urls(lines), "url")
    hosted = counts.where(F.when(F.col("cnt") > 0, has_host("url")))
    return hosted.select("url", url_host_text("url").alias("host"), "cnt")


def top_urls_per_host(lines: DataFrame, k: int = 3) -> DataFrame:
    """``(host, url, cnt, rnk)``: each host's k most visited URLs, ties by URL."""
    ranked = top_k_per_group(url_visit_counts(lines), "host", _url_order(), k)
    return ranked.select("host", "url", "cnt", "rnk")


def keep_hosts(visits: DataFrame, hosts: Iterable[str] | DataFrame) -> DataFrame:
    """Rows whose exact, case-sensitive ``host`` is on the allow-list (a collection or a ``host`` table)."""
    return keep_keys(visits, "host", hosts)


def host_allow_list(lines: DataFrame, hosts: Iterable[str] | DataFrame) -> DataFrame:
    """``(url, host, cnt)`` for URLs whose host is on the allow-list.

    A list is tested against every visit before the aggregation, so only listed
    hosts' URLs are shuffled; the test takes the extracted host text directly
    (an empty host is never listed), so the pattern runs once per visit.  A table
    of hosts is joined after it, with one row per URL instead of one per visit.
    """
    if isinstance(hosts, DataFrame):
        return keep_hosts(url_visit_counts(lines), hosts).select("url", "host", "cnt")
    listed = [h for h in hosts if h]
    host = url_host_text("url")
    visits = visit_urls(lines).where(host.isin(listed)).withColumn("host", host)
    return count_by(visits, ["url", "host"]).select("url", "host", "cnt")


def top_urls_for_listed_hosts(lines: DataFrame, hosts: Iterable[str] | DataFrame, k: int = 3) -> DataFrame:
    """``(host, url, cnt, rnk)``: top k URLs of each listed host; unvisited hosts give no rows."""
    ranked = top_k_per_group(host_allow_list(lines, hosts), "host", _url_order(), k)
    return ranked.select("host", "url", "cnt", "rnk")


def top_urls_nested(lines: DataFrame, k: int = 3) -> DataFrame:
    """``(host, top)``: one row per host, ``top`` its k best ``(rnk, url, cnt)`` in rank order."""
    return nest_ranked(top_urls_per_host(lines, k), "host", ["url", "cnt"])


def top_urls_overall(lines: DataFrame, n: int = 10) -> DataFrame:
    """``(pos, url, host, cnt)``: the n most visited URLs over all hosts."""
    return top_n(url_visit_counts(lines), _url_order(), n).select("pos", "url", "host", "cnt")


def _host_visits(lines: DataFrame) -> DataFrame:
    """``(host, cnt)``: visits per host.

    The host text is extracted once per visit and grouped as is; URLs without
    a host group under the empty string, which is dropped after the aggregate
    (tied to the count so that the optimizer keeps it there).
    """
    per_host = count_by(visit_urls(lines).select(url_host_text("url").alias("host")), "host")
    return per_host.where(F.when(F.col("cnt") > 0, F.col("host") != ""))


def distinct_hosts(lines: DataFrame) -> DataFrame:
    """``(host)``: every distinct host, case-sensitive."""
    return _host_visits(lines).select("host")


def host_visit_totals(lines: DataFrame) -> DataFrame:
    """``(host, cnt, urls)``: visits and distinct URLs per host."""
    per_url = url_visit_counts(lines)
    return per_url.groupBy("host").agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("urls"))


def distinct_urls_per_host(lines: DataFrame) -> DataFrame:
    """``(host, urls)``: exact number of distinct URL strings per host."""
    return count_by(url_visit_counts(lines), "host", "urls")


def approx_distinct_urls_per_host(lines: DataFrame, log2_registers: int = 13) -> DataFrame:
    """``(host, approx_urls)``: HyperLogLog estimate of distinct URLs per host.

    One shuffle of sketches that start small and never exceed ``2**log2_registers``
    bytes, whatever the number of URLs.  The default keeps errors near 1%.
    """
    visits = visit_urls(lines).withColumn("host", url_host_text("url"))
    per_host = visits.groupBy("host").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", log2_registers)).cast("double").alias("approx_urls"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per_host.where(F.when(F.col("_n") > 0, F.col("host") != "")).select("host", "approx_urls")


def top_hosts(lines: DataFrame, n: int = 10) -> DataFrame:
    """``(pos, host, cnt)``: the n hosts with most visits, ties by host."""
    return top_n(_host_visits(lines), [F.desc("cnt"), F.asc("host")], n).select("pos", "host", "cnt")


def hourly_visits_per_host(lines: DataFrame) -> DataFrame:
    """``(host, hour, cnt)``: visits per host and UTC hour of the visit time.

    Uses the strictly parsed visits; lines whose time is not a valid calendar
    time or whose URL has no host are left out.
    """
    visits = visit_records(lines).rows.where(F.col("host").isNotNull())
    # Whole hours since the epoch, so the bucket is a UTC hour in any session time zone.
    seconds = F.unix_seconds(ts14_to_timestamp(F.col("ts14").cast("string")))
    hour = F.timestamp_seconds(F.floor(seconds / 3600) * 3600)
    per_hour = visits.select("host", hour.alias("hour")).where(F.col("hour").isNotNull())
    return count_by(per_hour, ["host", "hour"])


def parse_visits(lines: DataFrame, on_error: str = "drop") -> Parsed:
    """Typed visits ``(ts14, url, host)`` and the quarantined invalid lines."""
    return visit_records(lines, on_error)


def write_top_urls_by_host(lines: DataFrame, path: str, k: int = 2) -> DataFrame:
    """Write each host's top k URLs to its own folder, ordered by rank; return the rows read back."""
    ranked = top_k_clustered(url_visit_counts(lines), "host", _url_order(), k).select("host", "url", "cnt", "rnk")
    write_layout(ranked, path, "host", clustered=True)
    back = read_written_layout(ranked.sparkSession, path, RANKED_SCHEMA, "host")
    return back.select("host", "url", "cnt", "rnk")


def write_visits_by_host(lines: DataFrame, path: str) -> DataFrame:
    """Write the parsed visit log with one folder per host; return the rows read back."""
    visits = visit_records(lines, allow_empty_url=True).rows
    write_layout(visits, path, "host")
    return read_written_layout(visits.sparkSession, path, VISIT_SCHEMA, "host").select("ts14", "url", "host")


# --- entry points over a folder of input tables ------------------------------------------------

# Default allow-list of the listed-hosts jobs: exact, case-sensitive host names.
LISTED_HOSTS = ("shop.larkspur.example", "Shop.Larkspur.example", "img_cdn.oldfen.example", "absent.example")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VISIT_TABLE)


def run_url_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(url, host, cnt)``: visits per distinct URL, for URLs with a host; reads ``visit_log`` from
    ``data_dir``.
    """
    return url_visit_counts(_lines(spark, data_dir))


def run_top_urls_per_host(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(host, url, cnt, rnk)``: each host's k most visited URLs, ties by URL; reads ``visit_log`` from
    ``data_dir``.
    """
    return top_urls_per_host(_lines(spark, data_dir), k)


def run_top_urls_for_listed_hosts(
    spark: SparkSession, data_dir: str, hosts: Iterable[str] = LISTED_HOSTS, k: int = 3
) -> DataFrame:
    """``(host, url, cnt, rnk)``: top k URLs of each listed host; unvisited hosts give no rows; reads
    ``visit_log`` from ``data_dir``.
    """
    return top_urls_for_listed_hosts(_lines(spark, data_dir), hosts, k)


def run_host_allow_list(spark: SparkSession, data_dir: str, hosts: Iterable[str] = LISTED_HOSTS) -> DataFrame:
    """``(url, host, cnt)`` for URLs whose host is on the allow-list; reads ``visit_log`` from ``data_dir``.
    """
    return host_allow_list(_lines(spark, data_dir), hosts)


def run_top_urls_nested(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(host, top)``: one row per host, ``top`` its k best ``(rnk, url, cnt)`` in rank order; reads
    ``visit_log`` from ``data_dir``.
    """
    return top_urls_nested(_lines(spark, data_dir), k)


def run_top_urls_overall(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``(pos, url, host, cnt)``: the n most visited URLs over all hosts; reads ``visit_log`` from ``data_dir``.
    """
    return top_urls_overall(_lines(spark, data_dir), n)


def run_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(host)``: every distinct host, case-sensitive; reads ``visit_log`` from ``data_dir``."""
    return distinct_hosts(_lines(spark, data_dir))


def run_host_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(host, cnt, urls)``: visits and distinct URLs per host; reads ``visit_log`` from ``data_dir``."""
    return host_visit_totals(_lines(spark, data_dir))


def run_distinct_urls_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(host, urls)``: exact number of distinct URL strings per host; reads ``visit_log`` from ``data_dir``.
    """
    return distinct_urls_per_host(_lines(spark, data_dir))


def run_approx_distinct_urls_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(host, approx_urls)``: HyperLogLog++ estimate of distinct URLs per host; reads ``visit_log`` from
    ``data_dir``.
    """
    return approx_distinct_urls_per_host(_lines(spark, data_dir))


def run_top_hosts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``(pos, host, cnt)``: the n hosts with most visits, ties by host; reads ``visit_log`` from ``data_dir``.
    """
    return top_hosts(_lines(spark, data_dir), n)


def run_hourly_visits_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(host, hour, cnt)``: visits per host and UTC hour of the visit time; reads ``visit_log`` from
    ``data_dir``.
    """
    return hourly_visits_per_host(_lines(spark, data_dir))


def run_visit_log_parse(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None, on_error: str = "drop"
) -> DataFrame:
    """Typed visits ``(ts14, url, host)``; reads ``visit_log`` from ``data_dir``.

    ``rejects_path`` gets the invalid lines; ``on_error="fail"`` fails on the first.
    """
    return parse_visits(_lines(spark, data_dir), on_error).keep_rejects(rejects_path)


def run_top_urls_by_host_layout(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 2) -> DataFrame:
    """Write each host's top k URLs to its own folder, ordered by rank; return the rows read back; reads
    ``visit_log`` from ``data_dir``.
    """
    return write_top_urls_by_host(_lines(spark, data_dir), out or scratch_path(spark, "top-urls-by-host"), k)


def run_visit_log_by_host_layout(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the parsed visit log with one folder per host; return the rows read back; reads ``visit_log`` from
    ``data_dir``.
    """
    return write_visits_by_host(_lines(spark, data_dir), out or scratch_path(spark, "visits-by-host"))
