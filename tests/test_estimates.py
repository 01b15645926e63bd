"""Approximate queries stay within their stated error bounds on the test tables."""

from __future__ import annotations

import pytest

from support import data_dir, duck_rows
from logsift import queries
from logsift.oracle import compose

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_hosts_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.date.isoformat(): (r.hosts_estimate, r.requests) for r in queries.approx_distinct_hosts_daily(spark, path).collect()}
    _, exact = duck_rows(path, compose("SELECT date, count(DISTINCT host), count(*) FROM requests GROUP BY date"))
    assert len(got) == len(exact)
    for day, hosts, n in exact:
        est, requests = got[day]
        assert requests == n
        assert abs(est - hosts) <= 0.05 * hosts


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_urls_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.date.isoformat(): (r.urls_estimate, r.error_urls_estimate) for r in queries.approx_distinct_urls_daily(spark, path).collect()}
    sql = compose(
        "SELECT date, count(DISTINCT url), count(DISTINCT url) FILTER (WHERE status >= 400 AND status < 600) "
        "FROM requests GROUP BY date"
    )
    _, exact = duck_rows(path, sql)
    assert len(got) == len(exact)
    for day, urls, err_urls in exact:
        est, err_est = got[day]
        assert abs(est - urls) <= 0.05 * urls
        assert abs(err_est - err_urls) <= 0.05 * err_urls
        assert (err_urls == 0) == (err_est == 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bytes_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    got = {r.date.isoformat(): r for r in queries.approx_bytes_quantiles(spark, path).collect()}
    _, exact = duck_rows(path, compose("SELECT date, list(bytes ORDER BY bytes) FROM requests WHERE bytes IS NOT NULL GROUP BY date"))
    assert len(got) == len(exact)
    for day, values in exact:
        row = got[day]
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_urls_found(spark, folder):
    path = data_dir(folder)
    got = {(r.month, r.url): r.count_estimate for r in queries.approx_top_urls(spark, path).collect()}
    sql = compose(
        "SELECT strftime(date, '%Y-%m') AS month, url, count(*) AS c, sum(count(*)) OVER (PARTITION BY strftime(date, '%Y-%m')) AS n "
        "FROM requests WHERE url IS NOT NULL GROUP BY 1, 2"
    )
    _, exact = duck_rows(path, sql)
    by_key = {(m, u): (c, n) for m, u, c, n in exact}
    for (m, u), (c, n) in by_key.items():
        if c >= 0.01 * n:
            assert (m, u) in got
        if c < 0.005 * n:
            assert (m, u) not in got
    for key, est in got.items():
        c, n = by_key[key]
        assert abs(est - c) <= 0.001 * n
