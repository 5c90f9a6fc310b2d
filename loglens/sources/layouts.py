"""Parsers for the fixed text layouts of the log and dimension files.

Fields are separated by a single character and empty fields are kept.  Each
line is checked with column expressions that scan to the fields they need
(no array is built for a check), and the typed columns of valid lines are
then cut out once.  Parsers that can meet dirty input return a
:class:`Parsed` pair: the valid rows and the rejected raw lines with a reason,
so that bad lines are set aside instead of silently lost.  With
``on_error="fail"`` the rows DataFrame raises on the first invalid line it
meets instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import is_ts14
from loglens.functions.urls import url_host

ON_ERROR_CHOICES = ("drop", "fail")

_INTEGER = r"^[+-]?[0-9]+\z"
_BOUND = r"^[0-9]+\z"


@dataclass(frozen=True)
class Parsed:
    """Valid typed rows and the quarantined raw lines (``line``, ``reason``)."""

    rows: DataFrame
    rejects: DataFrame

    def keep_rejects(self, path: str | None) -> DataFrame:
        """The valid rows, after the rejected lines were written to a new folder ``path``, if one is given."""
        if path:
            self.rejects.write.parquet(path)
        return self.rows


def _field(parts: Column, i: int) -> Column:
    """Zero-based field of a split line, NULL when the line is shorter."""
    return F.get(parts, i)


def _has_fields(line: Column, sep: str, n: int) -> Column:
    """True when the line has at least ``n`` ``sep``-separated fields (empty fields count).

    The text before the (n-1)-th separator is shorter than the line exactly
    when that separator exists; no array is built.
    """
    if n <= 1:
        return F.lit(True)
    return F.octet_length(F.substring_index(line, sep, n - 1)) < F.octet_length(line)


def _nth(line: Column, sep: str, i: int) -> Column:
    """Zero-based field ``i`` by literal scanning; only meaningful when the line has more than i fields.

    Checks and filters use this instead of splitting, because the optimizer
    copies a filter's expressions next to every use, and a full split of a long
    line per copy costs far more than scanning to the i-th separator.
    """
    head = F.substring_index(line, sep, i + 1)
    return head if i == 0 else F.substring_index(head, sep, -1)


def _reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, NULL when every check passes."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr


def _split(df: DataFrame, reason: Column, on_error: str, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, not {on_error!r}")
    tagged = df.withColumn("reason", reason)
    if on_error == "fail":
        message = F.concat(F.lit("invalid line ("), F.col("reason"), F.lit("): "), F.col("line"))
        ok = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    else:
        ok = F.col("reason").isNull()
    rows = tagged.where(ok)
    rejects = tagged.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return rows, rejects


# --- web visit log: ts14 <TAB> url [<TAB> ignored ...] ---------------------------------------


def visit_urls(lines: DataFrame) -> DataFrame:
    """``url`` of every visit line with at least two tab-separated fields.

    The time field is not checked: counting jobs only need the URL.  Duplicate
    lines are kept, because each line is a visit.
    """
    line = F.col("line")
    return lines.where(_has_fields(line, "\t", 2)).select(_nth(line, "\t", 1).alias("url"))


def visit_records(lines: DataFrame, on_error: str = "drop", allow_empty_url: bool = False) -> Parsed:
    """Typed visits ``(ts14, url, host)``.

    A line is valid with at least two tab-separated fields, a time of exactly
    14 digits and a non-empty URL, or any URL with ``allow_empty_url``; later fields are ignored.  ``host`` is NULL
    for URLs without a scheme or host.
    """
    line = F.col("line")
    reason = _reason(
        (~_has_fields(line, "\t", 2), "too_few_fields"),
        (~_nth(line, "\t", 0).rlike(r"^[0-9]{14}\z"), "bad_time"),
        ((_nth(line, "\t", 1) == "") & F.lit(not allow_empty_url), "empty_url"),
    )
    rows, rejects = _split(lines.select("line"), reason, on_error, [])
    url = _nth(line, "\t", 1)
    typed = rows.select(
        _nth(line, "\t", 0).cast("bigint").alias("ts14"),
        url.alias("url"),
        url_host(url).alias("host"),
    )
    return Parsed(typed, rejects)


# --- per-station cell logs: mobile,ts14,station_id,event_type ---------------------------------


def cell_events(lines: DataFrame, on_error: str = "drop") -> Parsed:
    """Typed attach/detach events ``(file, mobile, ts14, station_id, event_type)``.

    A line is valid with at least four comma-separated fields and a field 1 of
    14 digits forming a valid time.  Strings are kept exactly, including a
    trailing space in the event type.  Without a ``file`` column the file is
    NULL.
    """
    base = lines.select(
        (F.col("file") if "file" in lines.columns else F.lit(None).cast("string")).alias("file"), "line"
    )
    line = F.col("line")
    reason = _reason(
        (~_has_fields(line, ",", 4), "too_few_fields"),
        (~is_ts14(_nth(line, ",", 1)), "bad_time"),
    )
    rows, rejects = _split(base, reason, on_error, ["file"])
    parts = F.split(F.col("line"), ",", -1)
    typed = rows.select(
        "file",
        _field(parts, 0).alias("mobile"),
        _field(parts, 1).cast("bigint").alias("ts14"),
        _field(parts, 2).alias("station_id"),
        _field(parts, 3).alias("event_type"),
    )
    return Parsed(typed, rejects)


# --- station dimension: station_id,lon,lat,unused ---------------------------------------------


def station_positions(lines: DataFrame) -> DataFrame:
    """``(station_id, lon, lat)`` as exact strings; lines with fewer than three fields drop.

    Duplicate listings are kept: a station listed twice joins twice.
    """
    parts = F.split(F.col("line"), ",", -1)
    return lines.where(_has_fields(F.col("line"), ",", 3)).select(
        _field(parts, 0).alias("station_id"),
        _field(parts, 1).alias("lon"),
        _field(parts, 2).alias("lat"),
    )


# --- IP range rules: 15 pipe-separated fields -------------------------------------------------

IP_RULE_FIELDS = (
    "start_ip end_ip start_num end_num continent country province city district isp area_code "
    "country_en country_code lon lat"
).split()


def ip_rules(lines: DataFrame, on_error: str = "fail") -> Parsed:
    """Typed IP rules: the 15 fields, with ``start_num``/``end_num`` as BIGINT.

    By default a line without exactly 15 fields, a non-integer bound or a rule
    with ``start_num > end_num`` fails the job; overlaps between rules are
    checked by :func:`loglens.operators.range_join.validate_ranges`.
    """
    line = F.col("line")
    n_fields = len(IP_RULE_FIELDS)
    lo, hi = _nth(line, "|", 2), _nth(line, "|", 3)
    lo_ok = lo.rlike(_BOUND) & lo.try_cast("bigint").isNotNull()
    hi_ok = hi.rlike(_BOUND) & hi.try_cast("bigint").isNotNull()
    reason = _reason(
        (~_has_fields(line, "|", n_fields) | _has_fields(line, "|", n_fields + 1), "field_count"),
        (~F.coalesce(lo_ok, F.lit(False)), "bad_start_num"),
        (~F.coalesce(hi_ok, F.lit(False)), "bad_end_num"),
        (lo.try_cast("bigint") > hi.try_cast("bigint"), "inverted_range"),
    )
    rows, rejects = _split(lines.select("line"), reason, on_error, [])
    parts = F.split(F.col("line"), r"\|", -1)
    cols = []
    for i, name in enumerate(IP_RULE_FIELDS):
        c = _field(parts, i)
        cols.append((c.cast("bigint") if name in ("start_num", "end_num") else c).alias(name))
    return Parsed(rows.select(*cols), rejects)


# --- HTTP access log: stamp|ip|host|path|user_agent|referrer| ---------------------------------


def access_records(lines: DataFrame) -> DataFrame:
    """``(stamp, ip, host, path)`` for every line with at least two '|' fields.

    ``stamp`` keeps its 23 digits as text, ``ip`` is kept exactly (spaces
    included), absent fields are NULL.  A '|' inside a user agent shifts later
    fields; that is not repaired.
    """
    line = F.col("line")
    parts = F.split(line, r"\|", 5)
    return lines.where(_has_fields(line, "|", 2)).select(
        _nth(line, "|", 0).alias("stamp"),
        _nth(line, "|", 1).alias("ip"),
        _field(parts, 2).alias("host"),
        _field(parts, 3).alias("path"),
    )


# --- person records: id,name,age ---------------------------------------------------------------


def person_records(lines: DataFrame, on_error: str = "drop") -> Parsed:
    """Typed people ``(id BIGINT, name STRING, age INT)``.

    A line is valid with at least three comma-separated fields where fields 0
    and 2, without surrounding spaces, are decimal integers that fit their
    types.  The name is field 1 unchanged; later fields are ignored.
    """
    line = F.col("line")
    id_text, age_text = F.trim(_nth(line, ",", 0)), F.trim(_nth(line, ",", 2))
    reason = _reason(
        (~_has_fields(line, ",", 3), "too_few_fields"),
        (~F.coalesce(id_text.rlike(_INTEGER) & id_text.try_cast("bigint").isNotNull(), F.lit(False)), "bad_id"),
        (~F.coalesce(age_text.rlike(_INTEGER) & age_text.try_cast("int").isNotNull(), F.lit(False)), "bad_age"),
    )
    rows, rejects = _split(lines.select("line"), reason, on_error, [])
    typed = rows.select(
        id_text.cast("bigint").alias("id"),
        _nth(line, ",", 1).alias("name"),
        age_text.cast("int").alias("age"),
    )
    return Parsed(typed, rejects)


# --- any delimited layout ----------------------------------------------------------------------

_TYPE_PATTERNS = {"bigint": _INTEGER, "int": _INTEGER, "string": None}


def delimited_records(
    lines: DataFrame,
    sep: str,
    fields: list[tuple[int, str, str]],
    min_fields: int | None = None,
    on_error: str = "drop",
) -> Parsed:
    """Typed columns picked by position from ``sep``-separated lines.

    ``fields`` lists ``(position, name, type)`` with type ``string``, ``int``
    or ``bigint``; integers may carry surrounding spaces and a sign and must
    fit their type.  A line is valid with at least ``min_fields`` fields
    (default: one more than the largest position) and every integer field
    valid.  Empty fields are kept as empty strings.
    """
    line = F.col("line")
    need = min_fields if min_fields is not None else max(p for p, _, _ in fields) + 1
    checks = [(~_has_fields(line, sep, need), "too_few_fields")]
    for pos, name, typ in fields:
        if typ not in _TYPE_PATTERNS:
            raise ValueError(f"unsupported type {typ!r} for {name}")
        if _TYPE_PATTERNS[typ]:
            text = F.trim(_nth(line, sep, pos))
            ok = text.rlike(_TYPE_PATTERNS[typ]) & text.try_cast(typ).isNotNull()
            checks.append((~F.coalesce(ok, F.lit(False)), f"bad_{name}"))
    keep = ["file"] if "file" in lines.columns else []
    rows, rejects = _split(lines.select(*keep, "line"), _reason(*checks), on_error, keep)
    cols = []
    for pos, name, typ in fields:
        value = _nth(line, sep, pos)
        cols.append((F.trim(value).cast(typ) if typ != "string" else value).alias(name))
    return Parsed(rows.select(*keep, *cols), rejects)
