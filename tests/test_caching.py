"""Cache savings against a plain walk through the lines."""

from __future__ import annotations

import datetime as dt
import random

from logsift.operators import caching

START = dt.datetime(2031, 7, 1)
SCHEMA = "url string, method string, code string, instant timestamp, bytes bigint, file_name string, line_no bigint"


def _walk(rows, ttl):
    totals, fetched = [0, 0, 0, 0], {}
    for url, _, _, instant, size, _, _ in sorted(rows, key=lambda r: (r[3], r[5], r[6])):
        saved = url in fetched and (instant - fetched[url]).total_seconds() < ttl
        if not saved:
            fetched[url] = instant
        totals = [t + x for t, x in zip(totals, (1, size or 0, saved, saved * (size or 0)))]
    return (ttl, *totals)


def test_savings_equal_a_plain_walk(spark):
    draw = random.Random(4)
    rows = []
    for i in range(6000):
        url = "/hot" if i % 3 else f"/{draw.randrange(300)}"
        instant = START + dt.timedelta(seconds=int(draw.random() ** 2 * 400_000))
        rows.append((url, "GET", "200", instant, draw.choice([None, 0, 10, 999]), f"f{i % 4}", i))
    ignored = [(None, "GET", "200", START, 5, "f", 1), ("/hot", "POST", "200", START, 5, "f", 2), ("/hot", "GET", "304", START, 5, "f", 3)]
    requests = spark.createDataFrame(rows + ignored, SCHEMA)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for batch in ("7", size):  # a page's lines lie in many batches, or in one
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        got = {tuple(r) for r in caching.cache_savings(requests, [1, 60, 3600, 86400]).collect()}
        assert got == {_walk(rows, ttl) for ttl in (1, 60, 3600, 86400)}


def test_no_lines_save_nothing(spark):
    got = {tuple(r) for r in caching.cache_savings(spark.createDataFrame([], SCHEMA)).collect()}
    assert got == {(60, 0, 0, 0, 0), (3600, 0, 0, 0, 0), (86400, 0, 0, 0, 0)}
