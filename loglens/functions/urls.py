"""Host extraction from absolute URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, optional user info, then the host: a bracketed IPv6 literal or the
# text up to the first '/', '?', '#' or ':'.  Case is kept; underscores in the
# host and spaces in the path are accepted.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def url_host_text(url: Column | str) -> Column:
    """Host of an absolute URL, or the empty string when there is none."""
    return F.regexp_extract(F.col(url) if isinstance(url, str) else url, URL_HOST_PATTERN, 1)


def has_host(url: Column | str) -> Column:
    """True when the URL has a non-empty host.

    Filters should use this rather than ``url_host(url).isNotNull()``: the
    NULL test on ``url_host`` evaluates the pattern twice per row.
    """
    return url_host_text(url) != ""


def url_host(url: Column | str) -> Column:
    """Host of an absolute URL, or NULL when the URL has no scheme or an empty host."""
    host = url_host_text(url)
    return F.when(host != "", host)
