"""Outages, returning visitors, page importance and the merged log, against plain versions over collected lines."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_dir
from logsift import queries
from logsift.operators import importance, outages, parse, visitors
from logsift.plans import merge
from logsift.sources import tables

HOUR = 3600


@pytest.fixture(scope="module")
def archived(spark):
    """Parsed lines of the archived log, and the same as rows (host, second, date, status)."""
    log = tables.read_table(spark, data_dir("sf0.01"), tables.CLEAN_LOG)
    requests = parse.with_details(parse.parse_logs(log))
    return requests, [tuple(r) for r in requests.select("host", F.unix_seconds("instant"), "date", "status").collect()]


def test_visits_are_matched_with_the_outages_they_overlap(archived):
    requests, rows = archived
    failed = lambda status: status is not None and 500 <= status < 600
    total, bad = Counter(t // HOUR for _, t, _, _ in rows), Counter(t // HOUR for _, t, _, s in rows if failed(s))
    hours = sorted(h for h in total if total[h] >= 20 and bad[h] >= 0.05 * total[h])
    runs = [[h for _, h in run] for _, run in groupby(enumerate(hours), lambda x: x[1] - x[0])]
    assert any(len(run) > 1 for run in runs)
    want = {}
    for host, lines in groupby(sorted((h, t, failed(s)) for h, t, _, s in rows), lambda r: r[0]):
        visits = []
        for _, t, bad_line in lines:
            if not visits or t - visits[-1][-1][0] > 1800:
                visits.append([])
            visits[-1].append((t, bad_line))
        for visit in visits:
            for run in runs:
                start, end = run[0] * HOUR, (run[-1] + 1) * HOUR
                if visit[0][0] < end and visit[-1][0] >= start:
                    inside = [b for t, b in visit if start <= t < end]
                    want[host, visit[0][0], start] = (visit[-1][0], end, len(inside), sum(inside))
    found = outages.visits_hit_by_outages(requests)
    seconds = [F.unix_seconds(c) for c in ("session_start", "outage_start", "session_end", "outage_end")]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.select("host", *seconds, "requests", "failed").collect()}
    assert got == want and want


def test_returning_hosts_of_any_two_periods(spark, scratch, archived):
    requests, rows = archived
    visitors.daily_hosts(requests).write.parquet(f"{scratch}/days")
    sketches = spark.read.parquet(f"{scratch}/days")
    hosts = defaultdict(set)
    for host, _, date, _ in rows:
        hosts[date - dt.timedelta(days=date.weekday())].add(host)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in visitors.weekly_returns(sketches).collect()}
    assert set(found) == {(a, b) for a in hosts for b in hosts if a < b}
    for (a, b), (first, later, both) in found.items():
        assert abs(first - len(hosts[a])) <= 0.05 * len(hosts[a]) and abs(later - len(hosts[b])) <= 0.05 * len(hosts[b])
        assert abs(both - len(hosts[a] & hosts[b])) <= 0.05 * len(hosts[a] | hosts[b])
    day, far = min(hosts), dt.date(1999, 1, 1)
    assert visitors.returning_hosts(sketches, [(day, day, far, far)]).collect() == []


def test_importance_solves_its_equation(spark):
    draw = np.random.default_rng(3)
    steps = {(f"/{a}", f"/{b}"): int(n) for a, b, n in zip(draw.zipf(1.5, 300) % 40, draw.integers(0, 60, 300), draw.integers(1, 9, 300))}
    steps |= {("/loop", "/loop"): 50, ("/0", "/end"): 3}
    frame = spark.createDataFrame([(a, b, n) for (a, b), n in steps.items()], "from_url string, to_url string, hosts long")
    urls = sorted({u for pair in steps if pair[0] != pair[1] for u in pair})
    table = np.zeros((len(urls), len(urls)))
    for (a, b), n in steps.items():
        if a != b:
            table[urls.index(b), urls.index(a)] = n
    out = table.sum(axis=0)
    table = np.where(out > 0, table / np.maximum(out, 1), 1 / len(urls))
    want = np.linalg.solve(np.eye(len(urls)) - 0.85 * table, np.full(len(urls), 0.15 / len(urls)))
    got = {r["url"]: r["importance"] for r in importance.page_importance(frame).collect()}
    assert set(got) == set(urls) and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[u] / x - 1) < 1e-3 for u, x in zip(urls, want))
    assert importance.page_importance(frame.limit(0)).collect() == []


def test_merged_log_is_in_time_order_in_rows_and_files(spark, scratch):
    folder = data_dir("odd")
    lines, files = tables.read_access_log(spark, folder), tables.read_log_files(spark, folder)
    out = os.path.join(scratch, "merged")
    merged = merge.merge_site_log(spark, lines, files, out)
    rows = merged.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    original = parse.with_details(parse.parse_logs(queries.dedup_lines(spark, folder)))
    want = original.select(F.unix_seconds("instant"), "file_name", "line_no", "value").collect()
    want = sorted(tuple(r) for r in want)
    assert [(r["file_name"], r["line_no"], r["value"]) for r in rows] == [r[1:] for r in want]
    assert [r["utc_date"] for r in rows] == [dt.date(1970, 1, 1) + dt.timedelta(seconds=r[0]) for r in want]
    text = ""
    for day in sorted(d for d in os.listdir(out) if d.startswith("utc_date=")):
        for part in sorted(f for f in os.listdir(f"{out}/{day}") if f.startswith("part-")):
            with open(f"{out}/{day}/{part}", encoding="utf-8", newline="") as file:
                text += file.read()
    assert text == "".join(f"{r['value']}\n" for r in rows)
