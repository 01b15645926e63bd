"""Report sinks: JSON Lines, plain text and Parquet, with explicit save modes.

The default save mode refuses to touch an existing folder; ``overwrite``
replaces one folder only, on request.  Ordered outputs are written after a
global sort, so part files follow the key order; ``single_file`` gathers a
report into one task and one file, which is meant for report-sized tables
(one row per day, method and status, say), never for request-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logsift.session import path_exists


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def _arrange(df: DataFrame, order_by: Sequence[str] | None, single_file: bool) -> DataFrame:
    if single_file:
        gathered = df.repartition(1)
        return gathered.sortWithinPartitions(*order_by) if order_by else gathered
    return df.orderBy(*order_by) if order_by else df


def write_json(
    df: DataFrame,
    path: str,
    overwrite: bool = False,
    order_by: Sequence[str] | None = None,
    single_file: bool = False,
) -> None:
    """One JSON object per line; null fields are omitted, dates are ``yyyy-MM-dd``."""
    _arrange(df, order_by, single_file).write.mode(_mode(overwrite)).json(path)


def write_text(
    df: DataFrame,
    path: str,
    overwrite: bool = False,
    order_by: Sequence[str] | None = None,
    single_file: bool = False,
    column: str = "value",
) -> None:
    """Writes one string column as text lines (order columns may be extra)."""
    arranged = _arrange(df, order_by, single_file)
    arranged.select(column).write.mode(_mode(overwrite)).text(path)


def write_parquet(df: DataFrame, path: str, overwrite: bool = False, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(_mode(overwrite))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def refuse_existing(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fails before anything is written when any output folder already exists."""
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output already exists (ask for overwrite to replace): {', '.join(taken)}")
