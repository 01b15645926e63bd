"""Alerts for servers that have stopped sending log lines.

A server is silent when nothing has come from it for a set time while others went on.  Each
micro-batch reduces its lines to the first and last arrival per server and period of that length; no
silence fits into such a period, so none is lost.  What is known of each server is written with the
alerts under one commit, and the next batch reads only that: its cost does not grow with the stream's age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.session import materialize
from logsift.streaming import changelog

ALERT_COLUMNS = ["server_id", "last_received", "alert_at", "resumed_at"]


def alert_batch(table: str, files: DataFrame, hours: int = 48):
    """``foreachBatch`` function that writes new alerts, and ends those whose server is back."""
    base, gap = table.rstrip("/"), hours * 3_600_000_000
    servers, commits = f"{base}/servers", f"{base}/commits"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        heard = batch.join(files.select("file_id", "server_id"), "file_id").withColumn("at", F.unix_micros("received_at"))
        spans = heard.groupBy("server_id", F.expr(f"at div {gap}")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
        spans = spans.select("server_id", "first", "last", F.lit(False).alias("alerted"))
        known = changelog.batch_rows(spark, servers, commits, batch_id - 1)
        if known is not None:
            spans = spans.union(known.select("server_id", F.col("last").alias("first"), "last", "alerted"))
        before = Window.partitionBy("server_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
        spans = materialize(spark, spans.withColumn("before", F.max("last").over(before)))
        now = spans.agg(F.max("last")).first()[0]
        latest = spans.groupBy("server_id").agg(F.max(F.struct("last", "alerted")).alias("of")).select("server_id", "of.*")
        silent = F.col("last") + gap < F.lit(now)
        back = spans.where(F.col("first") > F.col("before") + gap).select("server_id", F.col("before").alias("last"), "first")
        gone = latest.where(silent & ~F.col("alerted")).select("server_id", "last", F.lit(None).cast("long").alias("first"))
        alerts = back.union(gone).select(
            "server_id",
            F.timestamp_micros("last").alias("last_received"),
            F.timestamp_micros(F.col("last") + gap).alias("alert_at"),
            F.timestamp_micros("first").alias("resumed_at"),
        )
        state = latest.select("server_id", "last", silent.alias("alerted"))
        changelog.append_tables({base: alerts, servers: state}, commits, batch_id)

    return write


def start_silence_alerts(
    lines: DataFrame, files: DataFrame, table: str, checkpoint: str, hours: int = 48, available_now: bool = True
) -> StreamingQuery:
    """Raises an alert once no line of a server has come for ``hours`` while other servers sent some.

    Lines are expected in the order of their arrival; lines of unknown files are ignored.
    """
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(alert_batch(table, files, hours))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silences(spark: SparkSession, table: str) -> DataFrame:
    """All alerts so far; ``resumed_at`` is null while the server is silent."""
    return changelog.current_table(spark, table, ["server_id", "last_received"], ALERT_COLUMNS)
