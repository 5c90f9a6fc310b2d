"""Readers: named Parquet tables, raw text files, fixed text layouts and JDBC."""

from loglens.sources.layouts import (
    Parsed,
    access_records,
    cell_events,
    delimited_records,
    ip_rules,
    person_records,
    station_positions,
    visit_records,
    visit_urls,
)
from loglens.sources.lines import read_table, read_text_lines

__all__ = [
    "Parsed",
    "access_records",
    "cell_events",
    "delimited_records",
    "ip_rules",
    "person_records",
    "read_table",
    "read_text_lines",
    "station_positions",
    "visit_records",
    "visit_urls",
]
