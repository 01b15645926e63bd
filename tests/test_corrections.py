"""Cases written out by hand: inactive servers, longer redeliveries, replays, many equal bad lines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from support import spark_rows
from logsift.operators import parse, servers
from logsift.plans import batch, corrections, ingest
from logsift.streaming import changelog


def _line(day: int, url: str) -> str:
    return f'h - - [{day:02d}/Mar/2024:10:00:00 +0000] "GET /{url} HTTP/1.0" 200 1'


def test_missing_days_skip_servers_out_of_service(spark):
    day = lambda n: dt.date(2024, 3, n)
    requests = spark.createDataFrame([(10, day(5)), (10, day(7))], "file_id bigint, date date")
    files = spark.createDataFrame([(10, 1)], "file_id bigint, server_id bigint")
    fleet = [(1, day(1), None), (2, day(20), None), (3, day(1), day(2)), (4, day(6), day(6)), (5, day(7), day(9))]
    fleet = spark.createDataFrame(fleet, "server_id bigint, active_from date, retired_on date")
    got = {tuple(r) for r in servers.missing_server_days(requests, files, fleet).collect()}
    assert got == {(1, day(6)), (4, day(6)), (5, day(7))}


def test_lines_only_a_later_delivery_holds_are_counted_once(spark, scratch):
    at = lambda h: dt.datetime(2024, 3, 6, h)
    files = [(1, "s/access_20240305_0.log", at(1)), (2, "s/access_20240305_0.log", at(2)), (3, "s/other.log", at(3))]
    files = spark.createDataFrame(files, "file_id bigint, file_name string, delivered_at timestamp")
    lines = [(1, 1, _line(5, "a")), (2, 1, _line(5, "a")), (2, 2, _line(5, "b")), (3, 1, _line(6, "c"))]
    lines = spark.createDataFrame(lines, "file_id bigint, line_no bigint, value string")
    for size in (1, 3):
        store = os.path.join(scratch, f"store-{size}")
        ingest.merge_daily_counts(spark, lines, files, store, batch_files=size)
        got = {(r["date"].day, r["count"]) for r in ingest.latest_counts(spark, store).collect()}
        assert got == {(5, 2), (6, 1)}


def test_replayed_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "table")
    changelog.append_batch(spark.range(3), table, 0)
    changelog.append_batch(spark.range(0), table, 0)
    assert changelog.committed_rows(spark, table).count() == 3
    changelog.append_batch(spark.range(2), table, 10)
    changelog.append_batch(spark.range(5), table, 1)
    changelog.append_batch(spark.range(9), table, 10)
    assert changelog.committed_rows(spark, table).count() == 10


def test_many_equal_bad_lines_are_written_by_several_tasks(spark, scratch):
    lines = spark.range(0, 20_000, numPartitions=4).select(
        F.lit(7).cast("bigint").alias("file_id"),
        F.col("id").alias("line_no"),
        F.when(F.col("id") == 5, F.lit(_line(5, "a"))).otherwise(F.lit("")).alias("value"),
    )
    counts = {r["report"]: r["rows"] for r in batch.run_reports(spark, lines, scratch, quarantine=True).collect()}
    assert counts["rejects"] == 19_999
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert rejects.select("line_no").distinct().count() == 19_999
    assert len(rejects.inputFiles()) == 4


def test_counts_changed_after_month_close(spark, scratch):
    at = lambda month, day, hour: dt.datetime(2024, month, day, hour)
    files = spark.createDataFrame([(1, "a", at(3, 1, 0)), (2, "b", at(3, 2, 0))], "file_id bigint, file_name string, delivered_at timestamp")
    rows = [(1, 1, _line(5, "a"), at(4, 1, 23)), (1, 2, _line(5, "a"), at(4, 2, 0)), (1, 3, _line(6, "a"), at(3, 7, 0))]
    rows += [(2, 1, _line(7, "a"), at(4, 9, 0)), (1, 1, _line(5, "a"), at(4, 1, 23))]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no bigint, value string, received_at timestamp")
    for _ in range(2):
        found = corrections.month_close_corrections(spark, lines, files, f"{scratch}/published").collect()
        assert {(r["date"].day, r["published_count"], r["final_count"]) for r in found} == {(5, 1, 2), (7, 0, 1)}
    # April closes with the next run; until then its counts are no corrections.
    april = lambda no, hour, *received: (3, no, _line(10, "a").replace("Mar", "Apr").replace(":10:", f":{hour}:"), at(*received))
    more = [april(1, 10, 4, 10, 12), (3, 2, _line(8, "a"), at(4, 11, 0))]
    for rows, want in ((more, set()), ([april(3, 11, 5, 2, 0)], {(4, 10, 1, 2)})):
        files = files.union(spark.createDataFrame([(3, "c", at(4, 10, 0))], files.schema)).distinct()
        lines = lines.union(spark.createDataFrame(rows, lines.schema))
        found = corrections.month_close_corrections(spark, lines, files, f"{scratch}/published").collect()
        got = {(r["date"].month, r["date"].day, r["published_count"], r["final_count"]) for r in found}
        assert got == {(3, 5, 1, 2), (3, 7, 0, 1), (3, 8, 0, 1)} | want


def test_combined_lines_are_recovered_once(spark, scratch):
    good = _line(5, "a")
    values = [good, f'{good} "-" "agent x"\r', f'{good} "" ""', f'{good} "one"', 'junk "-" "agent"', ""]
    lines = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "file_id bigint, line_no bigint, value string")
    for _ in range(2):
        got = {r["line_no"]: r for r in corrections.reprocess_quarantine(spark, lines, scratch).collect()}
    assert {i: (r["referrer"], r["agent"], r["url"]) for i, r in got.items() if r["recovered"]} == {1: ("-", "agent x", "/a"), 2: ("", "", "/a")}
    assert all(r["reason"] and r["url"] is None for r in got.values() if not r["recovered"]) and set(got) == {1, 2, 3, 4, 5}
    assert corrections.stored_requests(spark, scratch).count() == 3
    later = lines.union(spark.createDataFrame([(2, 1, good), (2, 2, f'{good} "-" "agent y"'), (2, 3, "junk")], lines.schema))
    for _ in range(2):
        assert corrections.reprocess_quarantine(spark, later, scratch).count() == 7
        assert corrections.stored_requests(spark, scratch).count() == 5


def test_public_copy_hides_hosts_and_keeps_reports(spark, scratch):
    # Made-up hosts and a made-up key.
    values = ['one.example bob x [05/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.0" 500 1', '[05/Mar/2024:10:00:00 +0000] "GET /b HTTP/1.0" 200 1\r']
    lines = spark.createDataFrame([(1, i, v) for i, v in enumerate([*values, values[0], "bad"])], "file_id bigint, line_no bigint, value string")
    copy = corrections.publish_log(lines, f"{scratch}/copy", "secret-word")
    plan = copy._jdf.queryExecution().toString()
    assert "sha2" in plan and "secret-word" not in plan
    got = [r["value"] for r in copy.orderBy("line_no").collect()]
    hosts = [v.split(" ")[0] for v in got]
    assert hosts[0] == hosts[2] != hosts[1] and all(h.isalnum() for h in hosts) and not any("bob" in v or "one." in v for v in got)
    assert spark_rows(parse.request_table(copy)) == spark_rows(parse.request_table(lines))
    assert corrections.publishable_lines(lines, "other").first()["value"] not in got
    assert sorted(r["value"] for r in spark.read.option("lineSep", "\n").text(f"{scratch}/copy").collect()) == sorted(got)
