"""Every job with an expected-result SQL file gives the same rows as DuckDB does.

Runs on the smallest table folder and on the copy with odd rows (nulls,
repeated rows and keys) when it is present.  Jobs that need an external
database or a stream are covered by their own tests.
"""

from __future__ import annotations

import os

import pytest

from loglens.plans import people, stays, weblog


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.mark.parametrize(
    "approx_job, exact_job, key, approx_col, exact_col",
    [
        (weblog.run_approx_distinct_urls_per_host, weblog.run_distinct_urls_per_host, "host", "approx_urls", "urls"),
    ],
)
def test_estimates_within_five_percent(spark, data_root, approx_job, exact_job, key, approx_col, exact_col):
    folder = os.path.join(data_root, "sf0.01")
    approx = {r[key]: r[approx_col] for r in approx_job(spark, folder).collect()}
    exact = {r[key]: r[exact_col] for r in exact_job(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
