"""Command-line entry points: ``python -m loglens <job> [options]``.

Inputs are raw text files (one row per line, ``--input-format text``, the
default) or Parquet tables holding a ``line`` column (and ``file`` for logs
spread over files).  Batch results are written to ``--output`` as Parquet
unless the job writes its own layout; stream jobs take a source folder, a sink
and a checkpoint folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans import codes, geoip, mobility, people, stays, visitors, weblog, words
from loglens.session import build_session
from loglens.sources.jdbc import remainder_predicates
from loglens.sources.lines import read_text_lines


def _lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_text_lines(spark, path, with_file=True)


def _props(args) -> dict:
    return json.loads(args.jdbc_properties) if args.jdbc_properties else {}


def _save(df: DataFrame, args) -> None:
    df.write.mode(args.mode).parquet(args.output)


def _batch(job):
    def run(spark, args):
        _save(job(spark, args), args)

    return run


def _given(value: int | None, default: int) -> int:
    return default if value is None else value


def _hosts(spark, args):
    """The allow-list: names from --hosts, or a table read from --hosts-from."""
    if args.hosts_from:
        return _lines(spark, args.hosts_from, args.input_format).select(F.col("line").alias("host"))
    if args.hosts is None:
        raise SystemExit("top-urls-for-listed-hosts needs --hosts or --hosts-from")
    return [h for h in args.hosts.split(",") if h]


JOBS = {
    "top-urls-per-host": (
        ["visits"],
        _batch(lambda s, a: weblog.top_urls_per_host(_lines(s, a.visits, a.input_format), _given(a.k, 3))),
    ),
    "top-urls-for-listed-hosts": (
        ["visits"],
        _batch(lambda s, a: weblog.top_urls_for_listed_hosts(_lines(s, a.visits, a.input_format), _hosts(s, a), _given(a.k, 3))),
    ),
    "top-urls-by-host-layout": (
        ["visits"],
        lambda s, a: weblog.write_top_urls_by_host(_lines(s, a.visits, a.input_format), a.output, _given(a.k, 2)),
    ),
    "visit-log-by-host-layout": (
        ["visits"],
        lambda s, a: weblog.write_visits_by_host(_lines(s, a.visits, a.input_format), a.output),
    ),
    "url-visit-counts": (["visits"], _batch(lambda s, a: weblog.url_visit_counts(_lines(s, a.visits, a.input_format)))),
    "top-dwell-stations": (
        ["cell_logs"],
        _batch(lambda s, a: mobility.top_dwell_stations(mobility.events(_lines(s, a.cell_logs, a.input_format)), _given(a.k, 2))),
    ),
    "top-dwell-located": (
        ["cell_logs", "stations"],
        _batch(
            lambda s, a: mobility.top_dwell_located(
                mobility.events(_lines(s, a.cell_logs, a.input_format)),
                mobility.stations(_lines(s, a.stations, a.input_format)),
                _given(a.k, 2),
            )
        ),
    ),
    "station-hourly-presence": (
        ["cell_logs"],
        _batch(lambda s, a: stays.station_hourly_presence(mobility.events(_lines(s, a.cell_logs, a.input_format)))),
    ),
    "home-work-stations": (
        ["cell_logs", "stations"],
        _batch(
            lambda s, a: stays.home_work_stations(
                mobility.events(_lines(s, a.cell_logs, a.input_format)),
                mobility.stations(_lines(s, a.stations, a.input_format)),
            )
        ),
    ),
    "station-moves": (
        ["cell_logs"],
        _batch(lambda s, a: stays.station_moves(mobility.events(_lines(s, a.cell_logs, a.input_format)))),
    ),
    "impossible-moves": (
        ["cell_logs", "stations"],
        _batch(
            lambda s, a: stays.impossible_moves(
                mobility.events(_lines(s, a.cell_logs, a.input_format)),
                mobility.stations(_lines(s, a.stations, a.input_format)),
            )
        ),
    ),
    "station-peak-load": (
        ["cell_logs"],
        _batch(lambda s, a: stays.station_peak_load(mobility.events(_lines(s, a.cell_logs, a.input_format)))),
    ),
    "visitor-sessions": (
        ["access_log"],
        _batch(lambda s, a: visitors.visitor_sessions(geoip.access(_lines(s, a.access_log, a.input_format)), _given(a.n, 30))),
    ),
    "ip-geo-enrich": (
        ["access_log", "ip_rules"],
        _batch(
            lambda s, a: geoip.ip_geo_enrich(
                geoip.access(_lines(s, a.access_log, a.input_format)), geoip.rules(_lines(s, a.ip_rules, a.input_format))
            )
        ),
    ),
    "host-audience-report": (
        ["access_log", "ip_rules"],
        _batch(
            lambda s, a: geoip.host_audience_report(
                geoip.access(_lines(s, a.access_log, a.input_format)), geoip.rules(_lines(s, a.ip_rules, a.input_format))
            )
        ),
    ),
    "visits-by-province": (
        ["access_log", "ip_rules"],
        _batch(
            lambda s, a: geoip.visits_by_province(
                geoip.access(_lines(s, a.access_log, a.input_format)), geoip.rules(_lines(s, a.ip_rules, a.input_format))
            )
        ),
    ),
    "province-visits-to-db": (
        ["access_log", "ip_rules", "jdbc_url"],
        lambda s, a: geoip.append_province_visits(
            geoip.access(_lines(s, a.access_log, a.input_format)),
            geoip.rules(_lines(s, a.ip_rules, a.input_format)),
            a.jdbc_url,
            a.table or "location_info",
            dt.date.fromisoformat(a.load_date) if a.load_date else None,
            _props(a),
        ),
    ),
    "code-range-extract": (
        ["jdbc_url", "table", "key_sql"],
        _batch(
            lambda s, a: codes.code_range_extract(
                s, a.jdbc_url, a.table, a.key_sql, a.lo, a.hi, a.partitions, _props(a)
            )
        ),
    ),
    "code-table-to-files": (
        ["jdbc_url", "table", "key_sql"],
        lambda s, a: codes.copy_code_table(
            s, a.jdbc_url, a.table, a.output, remainder_predicates(a.key_sql, a.partitions), _props(a)
        ),
    ),
    "people-multi-key-sort": (["scored"], _batch(lambda s, a: people.multi_key_sort(s.read.parquet(a.scored)))),
    "oldest-adults-sql": (
        ["people"],
        _batch(lambda s, a: people.oldest_adults_sql(_lines(s, a.people, a.input_format), a.min_age, _given(a.n, 2))),
    ),
    "word-count": (["corpus"], _batch(lambda s, a: words.word_count(_lines(s, a.corpus, a.input_format)))),
    "word-count-to-text": (
        ["corpus"],
        lambda s, a: words.write_word_count(_lines(s, a.corpus, a.input_format), a.output),
    ),
}

STREAM_JOBS = ("stream-word-count", "stream-lines", "stream-province-counts", "socket-word-count")


def _stream(spark: SparkSession, args) -> None:
    from loglens.streaming import intervals, provinces, sockets

    trigger = {"availableNow": True} if args.once else None
    if args.job == "socket-word-count":
        query = sockets.start_socket_word_count(spark, args.host, args.port, args.sink, args.checkpoint)
    elif args.job == "stream-province-counts":
        log = spark.readStream.schema("line string").text(args.source)
        rules = geoip.rules(_lines(spark, args.ip_rules, args.input_format))
        query = provinces.start_province_counts(log, rules, args.sink, args.checkpoint, trigger)
    else:
        feed = spark.readStream.schema("seq bigint, arrived_at timestamp, line string").parquet(args.source)
        start = intervals.start_interval_word_counts if args.job == "stream-word-count" else intervals.start_line_capture
        query = start(feed, args.sink, args.checkpoint, trigger=trigger)
    query.awaitTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loglens", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted([*JOBS, *STREAM_JOBS]))
    p.add_argument("--master", help="Spark master URL; defaults to the environment's")
    p.add_argument("--input-format", choices=["text", "parquet"], default="text")
    for name in ("visits", "cell_logs", "stations", "access_log", "ip_rules", "scored", "people", "corpus"):
        p.add_argument("--" + name.replace("_", "-"), dest=name)
    p.add_argument("--hosts", help="comma-separated allow-list of hosts")
    p.add_argument("--hosts-from", help="allow-list of hosts as lines of text files or of a table")
    p.add_argument("--k", type=int)
    p.add_argument("--n", type=int)
    p.add_argument("--min-age", type=int, default=20)
    p.add_argument("--output")
    p.add_argument("--mode", default="errorifexists", help="save mode for batch outputs")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-properties", help='JSON object of JDBC options, e.g. {"user": "u"}')
    p.add_argument("--table")
    p.add_argument("--key-sql", help="database expression giving the integer key")
    p.add_argument("--lo", type=int, default=1)
    p.add_argument("--hi", type=int, default=1000)
    p.add_argument("--partitions", type=int, default=2)
    p.add_argument("--load-date", help="YYYY-MM-DD; defaults to today")
    p.add_argument("--source", help="stream input folder")
    p.add_argument("--sink")
    p.add_argument("--checkpoint")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--host")
    p.add_argument("--port", type=int)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"loglens-{args.job}", args.master)
    if args.job in STREAM_JOBS:
        _stream(spark, args)
        return
    needed, run = JOBS[args.job]
    missing = [n for n in needed if getattr(args, n) in (None, "")]
    if missing:
        raise SystemExit(f"{args.job} needs --{', --'.join(m.replace('_', '-') for m in missing)}")
    run(spark, args)
