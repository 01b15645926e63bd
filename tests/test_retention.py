"""The log that keeps counts of old lines: nothing is lost or counted twice, and reports stay the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from support import data_dir, spark_rows
from logsift.operators import parse, reports
from logsift.plans import retention
from logsift.plans.batch import WEIGHT
from logsift.sources import tables


def _lines(spark, days, file_id=1):
    """One request on each given day of March, and a malformed line."""
    rows = [(file_id, i, f'h - - [{day:02}/Mar/2031:10:00:00 +0000] "GET /{day} HTTP/1.0" 500 1') for i, day in enumerate(days)]
    frame = spark.createDataFrame([*rows, (file_id, 99, "junk")], "file_id bigint, line_no bigint, value string")
    return frame.withColumn("received_at", F.lit(dt.datetime(2031, 4, 1)))


def _days(counts):
    return {r["date"].day: r["lines"] for r in counts.collect()}


def test_late_lines_join_the_counts_once(spark, scratch):
    store = f"{scratch}/log"
    retention.store_lines(_lines(spark, [1, 1, 5, 10]), store, 0)
    assert _days(retention.retire_old_lines(spark, store, keep_days=5)) == {1: 2, 5: 1}
    assert _days(retention.retire_old_lines(spark, store, keep_days=5)) == {1: 2, 5: 1}
    for _ in range(2):  # the second time as after a restart
        retention.store_lines(_lines(spark, [1, 12], file_id=2), store, 1)
    assert retention.stored_lines(spark, store).count() == 5
    assert _days(retention.retire_old_lines(spark, store, keep_days=5)) == {1: 3, 5: 1}
    assert _days(retention.retire_old_lines(spark, store, keep_days=2)) == {1: 3, 5: 1, 10: 1}
    left = retention.stored_lines(spark, store)
    assert sorted((r["file_id"], r["line_no"]) for r in left.collect()) == [(1, 99), (2, 1), (2, 99)]


def test_an_empty_log_has_no_counts(spark, scratch):
    retention.store_lines(_lines(spark, []).where("false"), f"{scratch}/log", 0)
    assert retention.retire_old_lines(spark, f"{scratch}/log").count() == 0
    assert retention.stored_lines(spark, f"{scratch}/log").count() == 0


def test_reports_stay_the_same(spark, scratch):
    lines = tables.read_access_log(spark, data_dir("odd"))
    retention.store_lines(lines, f"{scratch}/log", 0)
    retention.retire_old_lines(spark, f"{scratch}/log", keep_days=20)
    assert 0 < retention.stored_lines(spark, f"{scratch}/log").count() < lines.count()
    whole, weighted = parse.parse_logs(lines), retention.report_requests(spark, f"{scratch}/log")
    for report in (reports.server_errors, reports.daily_profile, reports.rolling_errors):
        assert spark_rows(report(weighted, weight=WEIGHT)) == spark_rows(report(whole))
