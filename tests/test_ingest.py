"""Raw text reading, line numbering, and restartable delivery ingestion."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from support import assert_same, data_dir, spark_rows
from logsift.oracle import duckdb_sql
from logsift.plans import ingest
from logsift.sources import tables
from logsift.sources.text import read_logs, with_line_numbers


def test_gzip_and_crlf_lines_are_kept_as_delivered(spark, scratch):
    path = os.path.join(scratch, "access_20240305_p00.log.gz")
    raw = b'h1 - - [05/Mar/2024:23:30:00 -0400] "GET /a\xff\x80 HTTP/1.0" 200 1\r\n\nlast line\n'
    with gzip.open(path, "wb") as fh:
        fh.write(raw)
    got = [r.value for r in read_logs(spark, path).collect()]
    assert got == ['h1 - - [05/Mar/2024:23:30:00 -0400] "GET /a�� HTTP/1.0" 200 1\r', "", "last line"]


def test_line_numbers_across_split_blocks(spark, scratch):
    path = os.path.join(scratch, "plain.log")
    lines = [f"line {i:05d} " + "x" * (i % 37) for i in range(3000)]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_logs(spark, path, with_path=True)
        assert df.rdd.getNumPartitions() > 5
        got = {r.line_no: r.value for r in with_line_numbers(df).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {i + 1: v for i, v in enumerate(lines)}


def test_ingest_ignores_uncommitted_attempts_and_resumes(spark, scratch):
    folder = data_dir("odd")
    lines, files = tables.read_access_log(spark, folder), tables.read_log_files(spark, folder)
    store = os.path.join(scratch, "store")
    assert ingest.ingest_files(spark, lines, files, store, batch_files=5, max_batches=1) == 1
    # A stopped run leaves a written but uncommitted attempt for the next batch.
    stray = ingest.INGESTED_COLUMNS
    junk = spark.createDataFrame([("x", 1, 1, None, "GET", "/junk", "200", 200)], ", ".join(
        f"{c} {t}" for c, t in zip(stray, ["string", "bigint", "bigint", "date", "string", "string", "string", "int"])
    ))
    junk.write.parquet(os.path.join(store, "requests", "changes", "batch_id=1", "attempt=astopped"))
    ingest.ingest_files(spark, lines, files, store, batch_files=5)
    assert ingest.ingest_files(spark, lines, files, store, batch_files=5) == 0
    assert_same(ingest.ingested_requests(spark, store), folder, duckdb_sql()["incremental_file_ingest"])


def test_merged_counts_do_not_depend_on_batch_size(spark, scratch):
    folder = data_dir("odd")
    lines, files = tables.read_access_log(spark, folder), tables.read_log_files(spark, folder)
    results = []
    for size in (3, 40):
        store = os.path.join(scratch, f"counts-{size}")
        ingest.merge_daily_counts(spark, lines, files, store, batch_files=size)
        results.append(spark_rows(ingest.latest_counts(spark, store)))
    assert results[0] == results[1]
    assert_same(ingest.latest_counts(spark, os.path.join(scratch, "counts-3")), folder, duckdb_sql()["merge_daily_counts"])


def test_staging_refuses_existing_months(spark, scratch):
    folder = data_dir("sf0.001")
    files = tables.read_log_files(spark, folder)
    lines = tables.read_access_log(spark, folder).select("file_id", "line_no", "value").distinct()
    root, store = os.path.join(scratch, "delivered"), os.path.join(scratch, "staged")
    in_order = lines.repartition("file_id").sortWithinPartitions("file_id", "line_no").select("file_id", "value")
    in_order.write.partitionBy("file_id").option("lineSep", "\n").text(root)
    months = ingest.stage_months(spark, root, files, store)
    assert len(months) == 2
    try:
        ingest.stage_months(spark, root, files, store)
        raise AssertionError("expected refusal")
    except FileExistsError:
        pass
    assert ingest.stage_months(spark, root, files, store, overwrite=True) == months
    staged = spark.read.parquet(store).select("file_id", "line_no", "value")
    known = lines.join(files.select("file_id"), "file_id")
    assert staged.count() == known.count() and staged.exceptAll(known.select(*staged.columns)).isEmpty()


def _backlog(spark, count=20):
    """Deliveries of one line each, made up for the tests, and then the first file once more."""
    line = 'h{} - - [05/Mar/2024:23:30:00 -0400] "GET /a HTTP/1.0" 200 1'
    at = dt.datetime(2024, 3, 6)
    files = [(i, f"web/access_{i % count}.log", at + dt.timedelta(hours=i)) for i in range(count + 1)]
    lines = [(i, 1, line.format(i % count), when) for i, _, when in files]
    return (
        spark.createDataFrame(lines, "file_id bigint, line_no bigint, value string, received_at timestamp"),
        spark.createDataFrame(files, "file_id bigint, file_name string, delivered_at timestamp"),
    )


def test_a_long_backlog_takes_few_batches(spark, scratch):
    lines, files = _backlog(spark)
    store = os.path.join(scratch, "store")
    assert ingest.ingest_files(spark, lines, files, store, batch_files=1) == 3
    assert sorted(r.file_id for r in ingest.ingested_requests(spark, store).collect()) == list(range(20))


def test_counts_of_a_long_backlog_take_few_batches(spark, scratch):
    lines, files = _backlog(spark)
    store = os.path.join(scratch, "store")
    assert ingest.merge_daily_counts(spark, lines, files, store, batch_files=1) == 3
    assert [r["count"] for r in ingest.latest_counts(spark, store).collect()] == [20]
