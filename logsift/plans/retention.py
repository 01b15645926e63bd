"""A stored log that keeps raw lines for some weeks and counts for ever.

Lines are stored by delivery and by the day written in them.  Retiring a day counts its lines by
the fields that the reports need and notes, under the same commit, which parts
(a delivery's lines of one day) are counted.  From then on these parts are no longer part of the log; their folders
``log/changes/batch_id=<delivery>/attempt=<...>/day=<day>`` may be deleted at any time.
A run that stops before its commit has changed nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.operators import parse
from logsift.plans.batch import REPORT_FIELDS, WEIGHT
from logsift.session import materialize
from logsift.streaming import changelog

LINE_COLUMNS = ["file_id", "line_no", "value", "received_at"]
STORED = "file_id bigint, line_no bigint, value string, received_at timestamp, batch_id bigint, attempt string, day date"
COUNT_COLUMNS = ["date", "method", "url", "code", "lines"]
COUNTED = "date date, method string, url string, code string, lines bigint"


def store_lines(lines: DataFrame, store: str, delivery: int) -> None:
    """Adds a delivery's lines to the stored log; a delivery that is stored already is left alone."""
    day = F.when(clf.rejection_reason("value").isNull(), clf.local_date("value"))
    by_day = lines.select(*LINE_COLUMNS, day.alias("day")).hint("rebalance", "day")
    changelog.append_batch(by_day, f"{store.rstrip('/')}/log", delivery, by=["day"])


def _parts(spark: SparkSession, store: str) -> DataFrame:
    """All stored lines that are not counted yet, with their delivery and day."""
    base = store.rstrip("/")
    rows = changelog.committed_rows(spark, f"{base}/log", schema=STORED)
    if rows is None:
        raise FileNotFoundError(f"no stored log under {store}")
    counted = changelog.committed_rows(spark, f"{base}/retired", f"{base}/commits")
    if counted is None:
        return rows
    counted = counted.select(F.col("delivery").alias("batch_id"), "day")
    return rows.join(counted, ["batch_id", "day"], "left_anti")


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines that the log still holds, malformed ones included."""
    return _parts(spark, store).select(*LINE_COLUMNS)


def retired_counts(spark: SparkSession, store: str) -> DataFrame:
    """Number of retired lines by date, method, url and code."""
    base = store.rstrip("/")
    rows = changelog.committed_rows(spark, f"{base}/counts", f"{base}/commits")
    if rows is None:
        return spark.createDataFrame([], COUNTED)
    return rows.groupBy("date", "method", "url", "code").agg(F.sum("lines").alias("lines"))


def retire_old_lines(spark: SparkSession, store: str, keep_days: int = 30) -> DataFrame:
    """Replaces lines ``keep_days`` or more days older than the newest one by counts; returns all counts.

    Lines of retired days that were delivered since the last run are added to the counts.
    Malformed lines have no day and stay.
    """
    base = store.rstrip("/")
    stored = _parts(spark, store)
    # A row for each delivery and day, from the folders' names.
    parts = materialize(spark, stored.where("day IS NOT NULL").select(F.col("batch_id").alias("delivery"), "day").distinct())
    newest = parts.select(F.max("day").alias("newest"))
    old = parts.join(F.broadcast(newest), F.datediff("newest", "day") >= keep_days).select("delivery", "day")
    if not old.isEmpty():
        lines = stored.join(old.withColumnRenamed("delivery", "batch_id"), ["batch_id", "day"], "left_semi")
        counts = parse.with_fields(lines).groupBy("date", "method", "url", "code").agg(F.count(F.lit(1)).alias("lines"))
        last = changelog.last_batch(spark, f"{base}/commits")
        number = 0 if last is None else last + 1
        changelog.append_tables({f"{base}/counts": counts, f"{base}/retired": old}, f"{base}/commits", number)
    return retired_counts(spark, store)


def report_requests(spark: SparkSession, store: str) -> DataFrame:
    """Retired and stored requests as one weighted table, from which ``batch.report_tables`` makes the reports."""
    kept = parse.parse_logs(stored_lines(spark, store)).select(*REPORT_FIELDS, F.lit(1).cast("long").alias("lines"))
    both = retired_counts(spark, store).select(*REPORT_FIELDS, "lines").union(kept)
    weight = F.when(F.col("method").isNull(), 0).otherwise(F.col("lines"))
    return both.select(*REPORT_FIELDS, weight.alias(WEIGHT), clf.status("code").alias("status"))
