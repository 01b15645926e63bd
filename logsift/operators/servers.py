"""Per-server views: joins of lines to their delivered file and server.

``log_files`` grows with the data (one row per delivered file), so it is
never force-broadcast: every job first aggregates the lines per ``file_id``
(and day or other small keys), joins that much smaller table to
``log_files`` and re-aggregates per server.  Spark and adaptive execution
then broadcast ``log_files`` only when its measured size is under the
session's broadcast threshold and fall back to a shuffle join otherwise.
Lines of unknown files keep ``server_id`` null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.operators import reports
from logsift.session import materialize


def attach_server(per_file: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``server_id`` of each row's file (null for unknown files)."""
    return per_file.join(files.select("file_id", "server_id"), "file_id", "left")


def server_names(per_server: DataFrame, servers: DataFrame) -> DataFrame:
    """Adds ``server_name`` from the server list (null if unknown)."""
    names = servers.select("server_id", "server_name")
    return per_server.join(names, "server_id", "left")


def server_daily_profile(requests: DataFrame, files: DataFrame, min_count: int = 10) -> DataFrame:
    """Daily profile split by the server that wrote the log."""
    per_file = reports.daily_counts(requests, keys=("file_id",))
    return (
        attach_server(per_file, files)
        .groupBy("server_id", "date", "method", "code")
        .agg(F.sum("count").cast("bigint").alias("count"))
        .where(F.col("count") >= min_count)
    )


def server_error_rates(requests: DataFrame, files: DataFrame, servers: DataFrame) -> DataFrame:
    """Requests, client/server errors and error rate per server and day."""
    per_file = requests.groupBy("file_id", "date").agg(
        F.count(F.lit(1)).alias("requests"),
        clf.count_if(clf.is_client_error()).alias("client_errors"),
        clf.count_if(clf.is_server_error()).alias("server_errors"),
    )
    per_server = (
        attach_server(per_file, files)
        .groupBy("server_id", "date")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("requests", "client_errors", "server_errors")])
    )
    return server_names(per_server, servers).select(
        "server_id",
        "server_name",
        "date",
        "requests",
        "client_errors",
        "server_errors",
        ((F.col("client_errors") + F.col("server_errors")) / F.col("requests")).alias("error_rate"),
    )


def rolling_errors_by_server(requests: DataFrame, files: DataFrame, days: int = 7, slide_days: int = 1) -> DataFrame:
    """Sliding error windows per server."""
    per_file_day = reports.error_days(requests, keys=("file_id",))
    per_server_day = (
        attach_server(per_file_day, files).groupBy("server_id", "date").agg(F.sum("n").alias("n"))
    )
    return reports.sliding_windows(per_server_day, days, slide_days, keys=("server_id",))


def late_arrivals(requests: DataFrame, files: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Lines, late lines and the largest delay (hours) per server and day."""
    delay = (F.unix_micros("received_at") - F.unix_micros("instant")) / F.lit(3_600_000_000.0)
    per_file = (
        requests.withColumn("_delay", delay)
        .groupBy("file_id", "date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            clf.count_if(F.col("_delay") > late_hours).alias("late_lines"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )
    return (
        attach_server(per_file, files)
        .groupBy("server_id", "date")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("late_lines").cast("bigint").alias("late_lines"),
            F.max("max_delay_hours").alias("max_delay_hours"),
        )
    )


def missing_server_days(requests: DataFrame, files: DataFrame, servers: DataFrame) -> DataFrame:
    """Days inside the observed span on which an active server sent no valid line."""
    file_days = materialize(requests.sparkSession, requests.select("file_id", "date").distinct())
    present = attach_server(file_days, files).select("server_id", "date")
    span = file_days.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if span is None or span["first"] is None:
        return present.limit(0)
    first, last = F.lit(span["first"]), F.lit(span["last"])
    in_span = (F.col("active_from") <= last) & (F.col("retired_on").isNull() | (F.col("retired_on") >= first))
    active = servers.where(in_span).select(
        "server_id",
        F.explode(
            F.sequence(
                F.greatest(F.col("active_from"), first),
                F.least(F.coalesce(F.col("retired_on"), last), last),
            )
        ).alias("date"),
    )
    return active.join(present, ["server_id", "date"], "left_anti")


def rejection_summary(checked: DataFrame, files: DataFrame, servers: DataFrame) -> DataFrame:
    """Malformed lines per server and reason, with their share of the server's lines.

    ``checked`` is the raw log with ``reason`` (``parse.with_reason``); one
    aggregation per (file, reason) yields both rejects and line totals.
    """
    per_file = checked.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("n"))
    with_server = materialize(checked.sparkSession, attach_server(per_file, files))
    totals = with_server.groupBy("server_id").agg(F.sum("n").alias("_all"))
    rejected = (
        with_server.where(F.col("reason").isNotNull())
        .groupBy("server_id", "reason")
        .agg(F.sum("n").cast("bigint").alias("rejected_lines"), F.count(F.lit(1)).alias("files"))
    )
    joined = rejected.join(totals, rejected["server_id"].eqNullSafe(totals["server_id"])).drop(totals["server_id"])
    return server_names(joined, servers).select(
        "server_id",
        "server_name",
        "reason",
        "rejected_lines",
        "files",
        (F.col("rejected_lines") / F.col("_all")).alias("share"),
    )
