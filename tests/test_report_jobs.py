"""Report jobs over whole tables: the single-file export, re-runs and monthly batches."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from support import data_dir, duck_rows
from logsift import queries
from logsift.oracle import compose, duckdb_sql
from logsift.plans import batch
from logsift.sources import tables

SQL = duckdb_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_single_file_holds_the_profile_in_order(spark, folder):
    path = data_dir(folder)
    lines = sorted(queries.single_file_export(spark, path).collect())
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    names, rows = duck_rows(path, SQL["daily_profile"])
    profile = [{k: v for k, v in zip(names, row) if v is not None} for row in rows]
    profile.sort(key=lambda r: (r["date"], r.get("method", ""), r["code"]))
    assert [json.loads(r.value) for r in lines] == profile


def test_replaced_reports_equal_a_first_run(spark):
    path = data_dir("sf0.001")
    first = {tuple(r) for r in queries.report_batch_quarantine(spark, path).collect()}
    assert {tuple(r) for r in queries.overwrite_reports(spark, path).collect()} == first


def test_monthly_reports_cover_each_month_alone(spark):
    path = data_dir("sf0.01")
    found = {(r.month, r.report): r.rows for r in queries.monthly_report_batch(spark, path).collect()}
    months = {month for month, _ in found}
    assert len(months) == 2 and set(found) == {(m, r) for m in months for r in ("task1", "task2", "task3", "rejects")}
    rejects = compose("SELECT count(*) FROM lines JOIN log_files USING (file_id) WHERE reason IS NOT NULL")
    assert sum(found[m, "rejects"] for m in months) == duck_rows(path, rejects)[1][0][0]
    windows = len(duck_rows(path, SQL["rolling_errors"])[1])
    assert windows <= sum(found[m, "task3"] for m in months) <= windows + 2 * 7


@pytest.mark.parametrize("job", ["strict", "quarantine", "monthly"])
def test_every_line_is_read_once(spark, scratch, job):
    path = data_dir("sf0.001")
    table = tables.CLEAN_LOG if job == "strict" else tables.ACCESS_LOG
    lines, seen = tables.read_table(spark, path, table), spark.sparkContext.accumulator(0)

    def noted(value):
        seen.add(1)
        return value

    watched = lines.withColumn("value", F.udf(noted, "string").asNondeterministic()("value"))
    if job == "monthly":
        batch.run_monthly_reports(spark, watched, tables.read_log_files(spark, path), scratch)
    else:
        batch.run_reports(spark, watched, f"{scratch}/{job}", quarantine=job == "quarantine")
    assert seen.value == lines.count()
