"""Exactly-once result tables for streaming aggregations.

Structured Streaming replays a micro-batch after a failure, so a
``foreachBatch`` writer must make replays harmless.  Each micro-batch is
written as one *attempt* folder under ``changes/batch_id=<n>/``, then a
one-row commit record names that attempt under ``commits/batch_id=<n>/``, so
looking up one batch costs the same however many came before.  Readers use
only committed attempts and, per batch, the first committed one; a replay
of a batch that already committed adds an attempt that readers ignore.
Nothing is ever deleted or rewritten.

The current result is the latest committed row per key (rows of later
batches replace earlier ones).  Result tables here are report-sized
(days, hours, windows, endpoints), so folding the change rows per key is a
small aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import list_files, path_exists


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex


def write_attempt(df: DataFrame, path: str, batch_id: int, attempt: str, by: Sequence[str] = ()) -> None:
    """Writes a batch's rows under a fresh attempt folder (not yet visible), in folders ``by`` columns."""
    folder = f"{path.rstrip('/')}/changes/batch_id={batch_id}/attempt={attempt}"
    df.write.mode("errorifexists").partitionBy(*by).parquet(folder)


def commit(spark: SparkSession, commits: str, batch_id: int, attempt: str) -> None:
    """Makes an attempt visible to readers of every table sharing ``commits``."""
    record = spark.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string").withColumn(
        "committed_at", F.current_timestamp()
    )
    record.write.mode("append").partitionBy("batch_id").parquet(commits)


def is_committed(spark: SparkSession, commits: str, batch_id: int) -> bool:
    """Whether the batch has a commit record."""
    return any(name.endswith(".parquet") for name in list_files(spark, f"{commits.rstrip('/')}/batch_id={batch_id}"))


def last_batch(spark: SparkSession, commits: str) -> int | None:
    """Number of the newest committed batch, from the names of the records' folders; None before the first."""
    numbers = [int(name.removeprefix("batch_id=")) for name in list_files(spark, commits) if name.startswith("batch_id=")]
    return next((n for n in sorted(numbers, reverse=True) if is_committed(spark, commits, n)), None)


def append_tables(tables: dict[str, DataFrame], commits: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Writes one batch's rows of several tables, by path, under a single commit.

    A batch that is committed already is left alone, so a replay after a restart
    changes nothing, whatever the clock of the restarted job says.
    """
    spark = next(iter(tables.values())).sparkSession
    if is_committed(spark, commits, batch_id):
        return
    attempt = new_attempt()
    for path, df in tables.items():
        write_attempt(df, path, batch_id, attempt, by)
    commit(spark, commits, batch_id, attempt)


def append_batch(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Writes one micro-batch's rows as a new attempt and commits it, once."""
    append_tables({path: df}, f"{path.rstrip('/')}/commits", batch_id, by)


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending (transformed) batches to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(transform(batch) if transform else batch, path, batch_id)

    return write


def chosen_attempts(spark: SparkSession, commits: str) -> DataFrame | None:
    """The first committed attempt of every batch; None before the first commit."""
    if not path_exists(spark, commits):
        return None
    return spark.read.parquet(commits).groupBy("batch_id").agg(
        F.min(F.struct("committed_at", "attempt")).getField("attempt").alias("attempt")
    )


def batch_rows(spark: SparkSession, path: str, commits: str, batch_id: int) -> DataFrame | None:
    """The committed rows of one batch, found without looking at any other; None if there is no such batch."""
    if not is_committed(spark, commits, batch_id):
        return None
    record = spark.read.parquet(f"{commits.rstrip('/')}/batch_id={batch_id}")
    attempt = record.agg(F.min(F.struct("committed_at", "attempt")).getField("attempt")).first()[0]
    return spark.read.parquet(f"{path.rstrip('/')}/changes/batch_id={batch_id}/attempt={attempt}")


def committed_rows(
    spark: SparkSession, path: str, commits: str | None = None, schema: str | None = None
) -> DataFrame | None:
    """All rows of committed attempts, with their ``batch_id``; None when empty.

    ``schema``, with the columns of the folders, is needed where a table may have no files yet.
    """
    base = path.rstrip("/")
    chosen = chosen_attempts(spark, commits or f"{base}/commits")
    if chosen is None or not path_exists(spark, f"{base}/changes"):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    changes = reader.option("basePath", f"{base}/changes").parquet(f"{base}/changes")
    return changes.join(chosen, ["batch_id", "attempt"], "left_semi")


def current_table(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Latest committed row per key, as ``columns``."""
    rows = committed_rows(spark, path)
    if rows is None:
        raise FileNotFoundError(f"no committed batches under {path}")
    values = [c for c in columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values]).select(*columns)


def appended_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """All committed rows (for append-only outputs), as ``columns``."""
    rows = committed_rows(spark, path)
    if rows is None:
        raise FileNotFoundError(f"no committed batches under {path}")
    return rows.select(*columns)
