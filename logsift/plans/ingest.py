"""Incremental ingestion of delivered log files, and the month-partitioned line store.

Deliveries are taken in ``delivered_at`` order, a batch of files at a time.
Each batch writes its outputs as new attempt folders and then one commit
record (see ``streaming.changelog``), so a stop at any point leaves either
a whole committed batch or an invisible attempt; a restart recomputes the
same batch and commits it once.  The ``files`` ledger, committed with the
data, records every file handled, which is how a restart knows where to
resume and how a later delivery of an already ingested file name is
skipped.

Each batch of a run takes GROWTH times as many files as the one before.  A few new
deliveries thus cost one small batch, while a long backlog is read in a number
of passes that grows with its logarithm only.

Only the range of the batch's file ids is read from the lines, so a log stored
by file is not read again for every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import parse, reports
from logsift.plans.batch import file_month
from logsift.session import materialize, path_exists
from logsift.sources.text import read_logs, with_line_numbers
from logsift.streaming import changelog

INGESTED_COLUMNS = ["file_name", "line_no", "file_id", "date", "method", "url", "code", "status"]
LEDGER = "files"
#: How many times as many files each batch of a run takes as the one before.
GROWTH = 8


def _commits(store: str) -> str:
    return f"{store.rstrip('/')}/commits"


def _table(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def committed(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """Committed rows of one table of the store (None before the first commit)."""
    return changelog.committed_rows(spark, _table(store, name), _commits(store))


def _next_batch(spark: SparkSession, store: str, files: DataFrame, batch_files: int):
    """The next ``batch_files`` pending deliveries and the batch number, or None when done."""
    ledger = committed(spark, store, LEDGER)
    pending = files if ledger is None else files.join(ledger.select("file_id"), "file_id", "left_anti")
    batch = materialize(
        spark,
        pending.select("file_id", "file_name", "delivered_at").orderBy("delivered_at", "file_id").limit(batch_files),
    )
    if batch.isEmpty():
        return None
    last = changelog.last_batch(spark, _commits(store))
    return batch, 0 if last is None else last + 1, ledger


def _accept(batch: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Marks each file of the batch accepted when it is the first delivery of its name."""
    first = batch.groupBy("file_name").agg(F.min(F.struct("delivered_at", "file_id")).getField("file_id").alias("_first"))
    marked = batch.join(first, "file_name").withColumn("accepted", F.col("file_id") == F.col("_first")).drop("_first")
    if ledger is not None:
        seen = ledger.where(F.col("accepted")).select("file_name").distinct().withColumn("_seen", F.lit(True))
        marked = marked.join(seen, "file_name", "left").withColumn(
            "accepted", F.col("accepted") & F.col("_seen").isNull()
        ).drop("_seen")
    return marked


def _of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of a batch's files; the range of the files' ids reaches the scan as a filter."""
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
    return lines.where(F.col("file_id").between(first, last)).join(files, "file_id")


def _new_lines(lines: DataFrame, batch: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Lines of all files of the batch that no earlier delivery of their file name held."""
    held = _of_files(lines, batch.select("file_id", "file_name", "delivered_at"))
    first = F.expr("row_number() over (partition by file_name, line_no order by delivered_at, file_id)")
    fresh = held.withColumn("_turn", first).where("_turn = 1").drop("_turn", "delivered_at")
    if ledger is None:
        return fresh
    earlier = materialize(
        lines.sparkSession, ledger.join(batch.select("file_name").distinct(), "file_name").select("file_id", "file_name")
    )
    if earlier.isEmpty():
        return fresh
    return fresh.join(_of_files(lines, earlier).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")


def run_batches(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    store: str,
    outputs: Callable[[SparkSession, str, DataFrame, int], dict[str, DataFrame]],
    batch_files: int = 100,
    max_batches: int | None = None,
    by_line: bool = False,
) -> int:
    """Processes pending deliveries batch by batch; returns the number of batches run.

    The first batch takes ``batch_files`` deliveries, later ones take more (see module notes).

    ``outputs(spark, store, batch_lines, batch_id)`` receives the lines of the
    batch's accepted files (with ``file_name``; exact copies of a row
    removed) and returns the tables to write for the batch.  With ``by_line`` a
    later delivery of a known file name is not skipped whole: the lines that no
    earlier delivery held are taken from it.
    """
    done = 0
    while max_batches is None or done < max_batches:
        step = _next_batch(spark, store, files, batch_files * GROWTH**done)
        if step is None:
            break
        batch, batch_id, ledger = step
        marked = materialize(spark, _accept(batch, ledger))
        if by_line:
            batch_lines = _new_lines(lines, marked, ledger)
        else:
            accepted = marked.where(F.col("accepted")).select("file_id", "file_name")
            batch_lines = materialize(spark, _of_files(lines, accepted).dropDuplicates(["file_id", "line_no"]))
        tables = dict(outputs(spark, store, batch_lines, batch_id))
        tables[LEDGER] = marked
        attempt = changelog.new_attempt()
        for name, df in tables.items():
            changelog.write_attempt(df, _table(store, name), batch_id, attempt)
        changelog.commit(spark, _commits(store), batch_id, attempt)
        done += 1
    return done


def request_outputs(spark: SparkSession, store: str, batch_lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    """Parsed valid lines to ``requests``, malformed lines to ``rejects``."""
    checked = parse.with_reason(batch_lines)
    valid = parse.with_fields(checked.where(F.col("reason").isNull()))
    return {
        "requests": valid.select(*INGESTED_COLUMNS),
        "rejects": checked.where(F.col("reason").isNotNull()).select(*parse.QUARANTINE_COLUMNS),
    }


def ingest_files(
    spark: SparkSession, lines: DataFrame, files: DataFrame, store: str, batch_files: int = 100, max_batches: int | None = None
) -> int:
    """Ingests new deliveries into the stored request table (see module notes)."""
    return run_batches(spark, lines, files, store, request_outputs, batch_files, max_batches)


def ingested_requests(spark: SparkSession, store: str) -> DataFrame:
    rows = committed(spark, store, "requests")
    if rows is None:
        raise FileNotFoundError(f"nothing ingested under {store}")
    return rows.select(*INGESTED_COLUMNS)


COUNT_KEYS = ["date", "method", "code"]


def count_outputs(spark: SparkSession, store: str, batch_lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    """Merges the batch's daily counts into the stored count table (a new version).

    The new version is the previous committed version with the batch's
    counts added per (date, method, code), inserting new keys; keys may be
    null, so the merge matches them null-safely.
    """
    delta = reports.daily_counts(parse.parse_logs(batch_lines)).withColumnRenamed("count", "_delta")
    previous = latest_counts(spark, store)
    if previous is None:
        merged = delta.withColumnRenamed("_delta", "count")
    else:
        cond = [previous[k].eqNullSafe(delta[k]) for k in COUNT_KEYS]
        joined = previous.join(delta, cond, "full_outer")
        merged = joined.select(
            *[F.coalesce(previous[k], delta[k]).alias(k) for k in COUNT_KEYS],
            (F.coalesce(previous["count"], F.lit(0)) + F.coalesce(delta["_delta"], F.lit(0))).cast("bigint").alias("count"),
        )
    return {"counts": merged.select(*COUNT_KEYS, "count")}


def latest_counts(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest committed version of the stored daily count table; earlier versions are not read."""
    last = changelog.last_batch(spark, _commits(store))
    return None if last is None else changelog.batch_rows(spark, _table(store, "counts"), _commits(store), last)


def merge_daily_counts(
    spark: SparkSession, lines: DataFrame, files: DataFrame, store: str, batch_files: int = 100, max_batches: int | None = None
) -> int:
    """Keeps the stored daily counts current, one delivery batch at a time."""
    return run_batches(spark, lines, files, store, count_outputs, batch_files, max_batches, by_line=True)


STAGED_COLUMNS = ["month", "server_id", "file_name", "file_id", "line_no", "value", "delivered_at"]


def _delivery(path: str) -> Column:
    return F.regexp_extract(path, r"/file_id=([0-9]+)/", 1).cast("long").alias("file_id")


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of the text files, plain or gzip, in folders ``file_id=<id>`` under ``root``."""
    numbered = with_line_numbers(read_logs(spark, f"{root.rstrip('/')}/file_id=*", with_path=True))
    return numbered.select(_delivery("file_path"), "line_no", "value")


def delivered_months(spark: SparkSession, root: str, files: DataFrame) -> list[str | None]:
    """Months of the files under ``root``, from their names alone: no file is opened."""
    paths = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/file_id=*").select(_delivery("path"))
    months = files.join(paths.distinct(), "file_id", "left_semi").select(file_month().alias("month")).distinct()
    return [row["month"] for row in months.collect()]


def stage_months(spark: SparkSession, root: str, files: DataFrame, store: str, overwrite: bool = False) -> list[str]:
    """Writes the delivered files' lines, unparsed, to a line store partitioned by file month.

    ``root`` holds the files as :func:`delivered_lines` reads them.  The month is that of the day
    in the file's name (the server's local day).  Months already in the store are refused, before any
    file is read, unless ``overwrite`` is asked for; with it, only the months being staged are replaced.
    Files are read twice: to count the lines before each of their blocks, and to write them.
    Returns the months written.
    """
    months = delivered_months(spark, root, files)
    base = store.rstrip("/")
    existing = [m for m in months if path_exists(spark, f"{base}/month={m if m is not None else '__HIVE_DEFAULT_PARTITION__'}")]
    if existing and not overwrite:
        raise FileExistsError(f"months already staged (ask for overwrite to replace): {', '.join(map(str, existing))}")
    meta = files.select("file_id", "server_id", "file_name", "delivered_at", file_month().alias("month"))
    (
        delivered_lines(spark, root)
        .join(meta, "file_id")
        .select(*STAGED_COLUMNS)
        .write.mode("overwrite" if existing else "append")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(base)
    )
    return sorted(str(m) for m in months)
