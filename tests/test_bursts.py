"""URLs that fail together, against all pairs in one table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_dir
from logsift import queries
from logsift.operators import bursts


def _plain(series: dict[str, dict[int, int]]) -> set[frozenset]:
    names = sorted(series)
    hours = sorted({h for s in series.values() for h in s})
    table = np.array([[series[n].get(h, 0) for h in hours] for n in names], float)
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    linked, groups = table @ table.T >= 0.5, {n: {n} for n in names}
    for i, j in np.argwhere(linked).tolist():
        both = groups[names[i]] | groups[names[j]]
        for n in both:
            groups[n] = both
    return {frozenset(g) for g in groups.values()}


def _found(rows) -> set[frozenset]:
    groups: dict[int, set] = {}
    for r in rows:
        groups.setdefault(r["cluster"], set()).add(r["url"])
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("block", [1_000, 7])
def test_any_number_of_outages_is_told_apart(spark, monkeypatch, block):
    # Made-up failures: 200 outages of three URLs each, a chain of overlapping ones, and scattered errors.
    monkeypatch.setattr(bursts, "BLOCK", block)
    draw = np.random.default_rng(4)
    series = {f"/o{i}/{u}": {3 * i + h: int(draw.integers(5, 9)) for h in range(2)} for i in range(200) for u in range(3)}
    series |= {f"/chain{i}": {1000 + i: 9, 1001 + i: 9, 1002 + i: 9} for i in range(40)}
    series |= {f"/stray{i}": {int(h): 1 for h in draw.choice(900, 15, replace=False)} for i in range(30)}
    series |= {f"/all{i}": {2000: 12} for i in range(60)} | {"/few": {2000: 9}}
    rows = [(url, hour * 3600, n) for url, cells in series.items() for hour, n in cells.items()]
    requests = spark.createDataFrame(rows, "url string, at long, n int").select(
        "url", F.timestamp_seconds("at").alias("instant"), F.lit(503).alias("status"), F.explode(F.sequence(F.lit(1), "n"))
    )
    found = bursts.error_burst_clusters(requests).collect()
    want = _plain({u: s for u, s in series.items() if sum(s.values()) >= 10})
    assert _found(found) == want and len(want) >= 200 + 1 + 1
    assert {r["url"]: r["server_errors"] for r in found} == {u: sum(s.values()) for u, s in series.items() if u != "/few"}
    assert bursts.error_burst_clusters(requests.limit(0)).collect() == []


def test_outages_of_the_archived_log(spark):
    rows = queries.error_burst_clusters(spark, data_dir("sf0.01")).collect()
    assert rows and len({r["url"] for r in rows}) == len(rows)
