"""Report semantics on small hand-built logs, and the batch's outputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from logsift.operators import parse, reports
from logsift.plans import batch


def _line(day: str, request: str, status: str, host: str = "h1") -> str:
    return f'{host} - - [{day}:12:00:00 -0400] "{request}" {status} 10'


def _log(spark, values):
    rows = [(i, v, dt.datetime(2024, 4, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_no bigint, value string, received_at timestamp").withColumn(
        "file_id", F.lit(1).cast("bigint")
    )


def test_status_boundaries(spark):
    codes = ["399", "400", "499", "500", "599", "600", "-"]
    log = _log(spark, [_line("05/Mar/2024", "GET /a HTTP/1.0", c) for c in codes])
    req = parse.parse_logs(log)
    assert sorted(r.code for r in reports.server_error_requests(req).collect()) == ["500", "599"]
    assert sorted(r.code for r in reports.error_requests(req).collect()) == ["400", "499", "500", "599"]


def test_daily_profile_threshold_is_inclusive(spark):
    values = (
        [_line("05/Mar/2024", "GET /nine HTTP/1.0", "201")] * 9
        + [_line("05/Mar/2024", "GET /ten HTTP/1.0", "202")] * 10
        + [_line("05/Mar/2024", "GET /eleven HTTP/1.0", "203")] * 11
    )
    got = reports.daily_profile(parse.parse_logs(_log(spark, values))).collect()
    assert sorted((r.code, r["count"]) for r in got) == [("202", 10), ("203", 11)]


def test_one_error_opens_seven_windows(spark):
    got = reports.rolling_errors(parse.parse_logs(_log(spark, [_line("05/Mar/2024", "GET /a", "404")]))).collect()
    starts = sorted(r.window_start for r in got)
    assert starts == [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(1, 8)]
    assert all(r.error_count == 1 and r.window_end - r.window_start == dt.timedelta(days=7) for r in got)


def test_gap_is_not_filled(spark):
    log = _log(spark, [_line("05/Mar/2024", "GET /a", "404"), _line("25/Mar/2024", "GET /a", "404")])
    assert reports.rolling_errors(parse.parse_logs(log)).count() == 14


@pytest.mark.parametrize("days,slide", [(28, 7), (7, 1), (10, 3)])
def test_custom_windows_match_brute_force(spark, days, slide):
    dates = ["01/Jan/2024", "05/Feb/2024", "06/Feb/2024", "29/Feb/2024", "15/Mar/2024"]
    log = _log(spark, [_line(d, "GET /a", "500") for d in dates] + [_line("06/Feb/2024", "GET /b", "200")])
    got = {(r.window_start, r.window_end): r.error_count for r in reports.rolling_errors(parse.parse_logs(log), days, slide).collect()}
    epoch = dt.date(1970, 1, 1)
    want: dict = {}
    for d in dates:
        day = dt.datetime.strptime(d, "%d/%b/%Y").date()
        for k in range((day - epoch).days - days + 1, (day - epoch).days + 1):
            if k % slide == 0:
                start = epoch + dt.timedelta(days=k)
                key = (start, start + dt.timedelta(days=days))
                want[key] = want.get(key, 0) + 1
    assert got == want


def test_all_space_request_forms_zero_count_group(spark):
    log = _log(spark, [_line("05/Mar/2024", " ", "500")])
    req = parse.parse_logs(log)
    assert [tuple(r) for r in reports.server_errors(req).collect()] == [(None, None, 0)]
    assert reports.daily_profile(req).count() == 0
    windows = reports.rolling_errors(req).collect()
    assert len(windows) == 7 and all(r.error_count == 0 for r in windows)


def test_render_rolling_text(spark):
    log = _log(spark, [_line("05/Mar/2024", "GET /a", "404")])
    text = reports.render_rolling_errors(reports.rolling_errors(parse.parse_logs(log))).orderBy("window_start")
    assert text.first().value == "from:\t2024-02-28\tto:\t2024-03-06\tavg:\t1\n"


def _read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().split("\n"))
    return out


def test_batch_writes_three_reports_in_order(spark, scratch):
    values = [_line(f"{d:02d}/Mar/2024", "GET /a HTTP/1.0", c) for d in range(1, 6) for c in ("200", "404", "500") for _ in range(10)]
    out = os.path.join(scratch, "reports")
    counts = {r.report: r.rows for r in batch.run_reports(spark, _log(spark, values), out).collect()}
    assert counts == {"task1": 1, "task2": 15, "task3": 11}
    task2 = [json.loads(x) for x in _read_lines(os.path.join(out, "task2")) if x]
    assert [r["date"] for r in task2] == sorted(r["date"] for r in task2)
    task3 = _read_lines(os.path.join(out, "task3"))
    assert task3[0].startswith("from:\t2024-02-24\tto:\t2024-03-02\tavg:\t20") and task3[1] == ""
    task1 = [json.loads(x) for x in _read_lines(os.path.join(out, "task1")) if x]
    assert task1 == [{"method": "GET", "url": "/a", "count": 50}]


def test_batch_strict_fails_before_writing(spark, scratch):
    values = [_line("05/Mar/2024", "GET /a HTTP/1.0", "200"), "garbage"]
    out = os.path.join(scratch, "reports")
    with pytest.raises(parse.MalformedLogError, match="no_timestamp"):
        batch.run_reports(spark, _log(spark, values), out)
    assert not os.path.exists(out)


def test_batch_quarantine_and_overwrite(spark, scratch):
    values = [_line("05/Mar/2024", "GET /a HTTP/1.0", "500")] * 12 + ["garbage", "garbage", ""]
    out = os.path.join(scratch, "reports")
    os.makedirs(os.path.join(out, "other"))
    first = {r.report: r.rows for r in batch.run_reports(spark, _log(spark, values), out, quarantine=True).collect()}
    assert first == {"task1": 1, "task2": 1, "task3": 7, "rejects": 3}
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert sorted(r.reason for r in rejects.collect()) == ["no_timestamp"] * 3
    with pytest.raises(FileExistsError):
        batch.run_reports(spark, _log(spark, values), out, quarantine=True)
    again = batch.run_reports(spark, _log(spark, values), out, quarantine=True, overwrite=True, min_count=100)
    assert {r.report: r.rows for r in again.collect()}["task2"] == 0
    assert os.path.isdir(os.path.join(out, "other"))
