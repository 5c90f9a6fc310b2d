"""Column expressions shared by the parsers and jobs (all JVM-side, no UDFs)."""
from loglens.functions.times import is_ts14, ts14_to_epoch_seconds, ts14_to_timestamp
from loglens.functions.urls import URL_HOST_PATTERN, has_host, url_host, url_host_text

__all__ = [
    "URL_HOST_PATTERN",
    "has_host",
    "is_ts14",
    "ts14_to_epoch_seconds",
    "ts14_to_timestamp",
    "url_host",
    "url_host_text",
]
