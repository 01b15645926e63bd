"""Visits and paths through the site, on small hand-made logs."""

from __future__ import annotations

import datetime as dt

from logsift.operators import sessions

START = dt.datetime(2031, 7, 1, 12, 0)
SCHEMA = "host string, instant timestamp, url string, status int, file_name string, line_no bigint"


def _requests(spark, rows):
    """Rows of (host, seconds after the start, url, status), in the order of one file."""
    return spark.createDataFrame(
        [(host, START + dt.timedelta(seconds=at), url, status, "a.log", i) for i, (host, at, url, status) in enumerate(rows)],
        SCHEMA,
    )


def _visits(df):
    return sorted((r.host, r.session_start, r.session_end, r.requests, r.errors, r.urls) for r in df.collect())


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_a_visit_ends_after_more_than_the_gap(spark):
    rows = [("a", 0, "/x", 200), ("a", 1800, "/x", 404), ("a", 3601, "/y", 200), ("b", 1800, None, 500)]
    assert _visits(sessions.host_sessions(_requests(spark, rows))) == [
        ("a", _at(0), _at(1800), 2, 1, 1),
        ("a", _at(3601), _at(3601), 1, 0, 1),
        ("b", _at(1800), _at(1800), 1, 1, 0),
    ]


def test_a_visit_may_last_for_hours(spark):
    rows = [("a", at, f"/{at % 7}", 200) for at in range(0, 6 * 3600, 1500)]
    assert _visits(sessions.host_sessions(_requests(spark, rows))) == [("a", _at(0), _at(21000), 15, 0, 7)]


def test_parts_of_separate_loads_give_the_same_visits(spark):
    rows = [("a", at * 977 % 9000, f"/{at % 5}", 200 + at % 3 * 150) for at in range(40)]
    whole = sessions.host_sessions(_requests(spark, rows))
    parts = sessions.visit_parts(_requests(spark, rows[::2])).union(sessions.visit_parts(_requests(spark, rows[1::2])))
    assert _visits(sessions.visits(parts)) == _visits(whole)


def test_transitions_add_up_to_lines_less_visits(spark):
    rows = [("a", 0, "/x", 200), ("a", 0, "/y", 200), ("a", 59, "/x", 200), ("a", 60, "/y", 200), ("a", 1860, "/y", 200)]
    rows += [("a", 3661, "/x", 200), ("a", 3662, None, 200), ("b", 10, "/x", 200), ("b", 500, "/y", 200), ("c", 1, "/x", 200)]
    found = {tuple(r) for r in sessions.page_transitions(_requests(spark, rows)).collect()}
    assert found == {("/x", "/y", 3, 2), ("/y", "/x", 1, 1), ("/y", "/y", 1, 1)}


def test_no_lines_no_visits(spark):
    empty = _requests(spark, [("a", 0, "/x", 200)]).where("false")
    assert sessions.host_sessions(empty).count() == sessions.page_transitions(empty).count() == 0
