"""Delivery bookkeeping: repeated rows, redelivered files, announced line counts.

A log line is identified across deliveries by (file_name, line_no);
(file_id, line_no) identifies a received row up to exact copies.  Removing
copies needs one shuffle of the lines on their identity, with map-side
partial aggregation so a line received many times crosses the network once
per task.  File-level facts (which deliveries share a name) come from
``log_files``, which is far smaller than the lines; joins against it are
left to Spark's size-checked broadcast or a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once, taken from its earliest delivery.

    Earliest means smallest delivered_at, then smallest file_id.  Lines of
    files missing from ``files`` are dropped; validity is not checked.
    """
    meta = files.select("file_id", "file_name", "delivered_at")
    ranked = lines.join(meta, "file_id", "inner").groupBy("file_name", "line_no").agg(
        F.min(F.struct("delivered_at", "file_id", "value", "received_at")).alias("_first")
    )
    return ranked.select(
        "file_name",
        "line_no",
        F.col("_first.file_id").alias("file_id"),
        F.col("_first.value").alias("value"),
        F.col("_first.received_at").alias("received_at"),
    )


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """File names delivered two or more times and whether all deliveries match.

    ``same_lines`` compares the sets of distinct (line_no, value) pairs
    exactly: every pair seen in any delivery of the name must occur in all
    of them.  Only lines of redelivered names are shuffled for the check.
    """
    per_name = (
        files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(F.struct("delivered_at", "file_id")).alias("_first"),
            F.max(F.struct("delivered_at", "file_id")).alias("_last"),
        )
        .where(F.col("deliveries") >= 2)
    )
    members = files.select("file_id", "file_name").join(per_name.select("file_name"), "file_name")
    pairs = (
        lines.join(members, "file_id")
        .select("file_name", "file_id", "line_no", "value")
        .distinct()
        .groupBy("file_name", "line_no", "value")
        .agg(F.count(F.lit(1)).alias("_holders"))
        .groupBy("file_name")
        .agg(F.min("_holders").alias("_min_holders"))
    )
    return per_name.join(pairs, "file_name", "left").select(
        "file_name",
        "deliveries",
        F.col("_first.file_id").alias("first_file_id"),
        F.col("_first.delivered_at").alias("first_delivered_at"),
        F.col("_last.file_id").alias("last_file_id"),
        F.col("_last.delivered_at").alias("last_delivered_at"),
        (F.col("_min_holders").isNull() | (F.col("_min_holders") == F.col("deliveries"))).alias("same_lines"),
    )


def manifest_reconciliation(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Announced versus received line counts per delivered file."""
    per_line = lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_received"), F.sum("_copies").alias("_rows")
    )
    joined = files.select("file_id", "file_name", "declared_lines").join(per_file, "file_id", "left")
    received = F.coalesce(F.col("_received"), F.lit(0)).cast("bigint")
    declared = F.col("declared_lines")
    return joined.select(
        "file_id",
        "file_name",
        "declared_lines",
        received.alias("received_lines"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - received).cast("bigint").alias("repeated_rows"),
        F.when(declared.isNull(), F.lit("undeclared"))
        .when(declared == received, F.lit("ok"))
        .when(received < declared, F.lit("short"))
        .otherwise(F.lit("over"))
        .alias("state"),
    )
