"""URL templates, error-rate levels and polling clients against plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from support import data_dir
from logsift import queries
from logsift.operators import parse, polling, shifts, templates
from logsift.sources import tables


def plain_templates(urls: set[str], most: int = 5) -> dict[str, str]:
    paths = {u: u.split("?")[0].split("/") for u in urls}
    heads = {u: () for u in urls}
    shape = lambda segment: re.sub("[0-9]+", "*", segment)
    for at in range(max(map(len, paths.values()))):
        seen = defaultdict(set)
        for u, parts in paths.items():
            if at < len(parts):
                seen[heads[u], shape(parts[at])].add(parts[at])
        heads = {
            u: (*heads[u], shape(p[at]) if len(seen[heads[u], shape(p[at])]) > most else p[at]) if at < len(p) else heads[u]
            for u, p in paths.items()
        }
    return {u: "/".join(heads[u]) + ("?*" if "?" in u else "") for u in urls}


def test_templates_of_made_up_and_logged_urls(spark):
    urls = [f"/docs/s{i % 9}/photo-{i}.jpg?id={i}" for i in range(60)] + [f"/news/{y}/" for y in range(2025, 2030)]
    urls += ["", "?", "/", "//", "x", "/docs/s1", "/docs/s1/", "/docs", "*"] + [f"{i}" for i in range(6)] + [f"/a/{i}/b/{j}" for i in range(7) for j in range(i)]
    made = spark.createDataFrame([(u,) for u in urls * 2] + [(None,)], "url string")
    logged = parse.parse_logs(tables.read_access_log(spark, data_dir("odd"))).select("url")
    for requests in (made, logged):
        counts = Counter(r["url"] for r in requests.collect() if r["url"] is not None)
        found = templates.url_templates(requests).collect()
        assert {r["url"]: r["requests"] for r in found} == counts and len(found) == len(counts)
        assert {r["url"]: r["template"] for r in found} == plain_templates(set(counts))


def plain_levels(lines, errors, penalty):
    """Least cost of any cut, by trying every last stretch."""
    def cost(a, b):
        n, k = lines[a:b].sum(), errors[a:b].sum()
        return -2 * sum(x * np.log(x / n) for x in (k, n - k) if x)

    best = [-penalty]
    for end in range(1, len(lines) + 1):
        best.append(min(best[a] + cost(a, end) + penalty for a in range(end)))
    return best[-1], cost


def test_levels_have_the_least_cost():
    draw = np.random.default_rng(8)
    for rates in ([0.1], [0.02, 0.6], [0.0, 1.0, 0.2], [0.3, 0.35]):
        rate = np.repeat(rates, 40)
        lines = draw.integers(1, 30, len(rate)).astype(float)
        errors = draw.binomial(lines.astype(int), rate).astype(float)
        penalty = 3 * np.log(lines.sum())
        starts = shifts.level_starts(lines, errors, penalty)
        least, cost = plain_levels(lines, errors, penalty)
        got = sum(cost(a, b) for a, b in zip(starts, [*starts[1:], len(lines)])) + penalty * (len(starts) - 1)
        assert abs(got - least) < 1e-6 and starts[0] == 0


def test_every_line_of_a_failing_url_is_in_one_level(spark):
    folder = data_dir("sf0.01")
    found = queries.error_rate_shifts(spark, folder).groupBy("url").agg(F.sum("requests"), F.sum("server_errors")).collect()
    requests = parse.parse_logs(tables.read_table(spark, folder, tables.CLEAN_LOG)).select("url", "status").collect()
    total = Counter(r["url"] for r in requests if r["url"] is not None)
    bad = Counter(r["url"] for r in requests if r["status"] is not None and 500 <= r["status"] < 600)
    assert {tuple(r) for r in found} == {(u, total[u], n) for u, n in bad.items() if n >= 10 and u is not None} and found


def test_pollers_and_their_intervals(spark):
    # Made-up clients: a steady one, one over midnight with slack, an irregular one, and bursts at equal instants.
    draw = np.random.default_rng(6)
    start = 86_400 * 19_000 - 5_000
    times = {"steady": [start + 60 * i for i in range(200)], "slack": [start + 300 * i + int(draw.integers(0, 2)) for i in range(40)]}
    times |= {"random": sorted(int(start + x) for x in draw.integers(0, 90_000, 300)), "burst": [start + 900 * (i // 3) for i in range(90)]}
    times |= {"few": [start + 60 * i for i in range(20)], "even": [start + t for i in range(11) for t in (i * 20, i * 20 + 9)]}
    rows = [(1, n, h, t) for n, (h, t) in enumerate((h, t) for h, own in times.items() for t in own)]
    frame = spark.createDataFrame(rows + rows[:50], "file_id long, line_no long, host string, at long")
    found = polling.polling_clients(frame.withColumn("instant", F.timestamp_seconds("at"))).collect()
    want = set()
    for host, own in times.items():
        gaps = sorted(np.diff(sorted(own)).tolist())
        middle = gaps[(len(gaps) - 1) // 2]
        regular = sum(abs(g - middle) <= 2 for g in gaps)
        if len(gaps) >= 20 and middle > 2 and regular >= 0.9 * len(gaps):
            want.add((host, middle, len(gaps), regular))
    assert {tuple(r) for r in found} == want and {h for h, *_ in want} == {"steady", "slack", "even"}
    assert len(queries.polling_clients(spark, data_dir("sf0.01")).columns) == 4
