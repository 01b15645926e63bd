"""The report batch: three reports over a raw log, optional quarantine.

Plan
----
1. **The log is read once.**  Each line is validated and parsed in the same pass.
   With quarantine, that pass stores a narrow table: the report fields of valid lines and the
   whole of malformed ones.  Rejects stay rows all the way; equal lines are never brought together.
2. **Valid lines are collapsed** to a *summary*: the report keys (day, method, status
   text, and the URL of 5xx lines) with the number of requests.  Partial aggregation does
   this within each task, however skewed hosts, paths or days are.  In strict mode the
   summary also counts malformed lines by reason, and the run fails if there are any, before
   anything is written.
3. **Write** ``task1`` (server errors, JSON Lines), ``task2`` (daily profile,
   JSON Lines ordered by day) and ``task3`` (rolling error text ordered by
   window start).  Existing report folders are refused unless ``overwrite``
   is asked for, and the check happens before anything is written.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.operators import parse, reports
from logsift.session import materialize, scratch_dir
from logsift.sources import sinks

WEIGHT = "weight"
REPORT_FIELDS = ["date", "method", "code", "url"]
RESULT_SCHEMA = "report string, rows bigint"
MONTHLY_RESULT_SCHEMA = "month string, report string, rows bigint"


def structured(lines: DataFrame) -> DataFrame:
    """One row per line: the report fields of valid lines, and what rejects keep of malformed ones.

    ``reason`` is null for valid lines.  Their URL is kept for 5xx answers only.
    """
    parsed = parse.with_fields(parse.with_reason(lines))
    valid = F.col("reason").isNull()
    fields = {name: F.col(name) for name in REPORT_FIELDS} | {"url": F.when(clf.is_server_error("status"), F.col("url"))}
    return parsed.select(
        *[c for c in ("file_id", "line_no") if c in lines.columns],
        "reason",
        F.when(~valid, F.col("value")).alias("value"),
        *[F.when(valid, column).alias(name) for name, column in fields.items()],
    )


def summarize(rows: DataFrame, keys: Sequence[str] = (), *more: Column) -> DataFrame:
    """Collapses structured lines to a weighted request table.

    Output columns: ``keys``, date, method, code, url (5xx lines only), weight
    (requests with a non-null method), ``more`` aggregates, and status.
    """
    return (
        rows.groupBy(*keys, *REPORT_FIELDS)
        .agg(F.count("method").alias(WEIGHT), *more)
        .withColumn("status", clf.status("code"))
    )


def _strict_summary(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The summary of a log without malformed lines; fails naming one if there are any."""
    rows = structured(lines)
    place = [c for c in ("file_id", "line_no") if c in rows.columns]
    first = F.min(F.when(F.col("reason").isNotNull(), F.struct(*place, "reason"))).alias("_bad")
    summary = materialize(spark, summarize(rows, ("reason",), first))
    bad = summary.where(F.col("reason").isNotNull()).select("_bad.*").take(1)
    if bad:
        raise parse.malformed(bad[0])
    return summary.drop("reason", "_bad")


def _stored(spark: SparkSession, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Structured valid and malformed lines, stored by one pass over the log."""
    path = scratch_dir(spark, "structured-lines")
    sinks.write_parquet(structured(lines), path)
    rows = spark.read.parquet(path)
    return rows.where(F.col("reason").isNull()), rows.where(F.col("reason").isNotNull())


def report_tables(summary: DataFrame, min_count: int = 10) -> dict[str, tuple[DataFrame, str]]:
    """The three reports derived from a summary, with their output formats."""
    return {
        "task1": (reports.server_errors(summary, weight=WEIGHT), "json"),
        "task2": (reports.daily_profile(summary, min_count, weight=WEIGHT), "json_by_date"),
        "task3": (reports.render_rolling_errors(reports.rolling_errors(summary, weight=WEIGHT)), "text"),
    }


def _write(df: DataFrame, kind: str, path: str, overwrite: bool) -> None:
    if kind == "json":
        sinks.write_json(df, path, overwrite)
    elif kind == "json_by_date":
        sinks.write_json(df, path, overwrite, order_by=["date", "method", "code"])
    elif kind == "text":
        sinks.write_text(df, path, overwrite, order_by=["window_start"])
    else:
        sinks.write_parquet(df, path, overwrite)


def run_reports(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    quarantine: bool = False,
    overwrite: bool = False,
    min_count: int = 10,
) -> DataFrame:
    """Writes task1-task3 (and ``rejects`` in quarantine mode) under ``output``.

    Returns ``(report, rows)``: the number of records written per output.
    Strict mode (the default) fails naming a reason and writes nothing when
    any line is malformed.
    """
    base = output.rstrip("/")
    names = ["task1", "task2", "task3"] + (["rejects"] if quarantine else [])
    if not overwrite:
        sinks.refuse_existing(spark, [f"{base}/{n}" for n in names])
    if quarantine:
        valid, rejects = _stored(spark, lines)
        outputs = report_tables(materialize(spark, summarize(valid)), min_count)
        outputs["rejects"] = (rejects.select(*parse.QUARANTINE_COLUMNS), "parquet")
    else:
        outputs = report_tables(_strict_summary(spark, lines), min_count)
    counts = []
    for name in names:
        df, kind = outputs[name]
        _write(df, kind, f"{base}/{name}", overwrite)
        written = spark.read.parquet(f"{base}/{name}") if kind == "parquet" else df
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def file_month(file_name: str = "file_name") -> F.Column:
    """``yyyy-MM`` of the local day in a delivered file's name, null when absent."""
    day = F.regexp_extract(F.col(file_name), r"access_([0-9]{8})(?![0-9])", 1)
    return F.date_format(F.try_to_date(F.nullif(day, F.lit("")), "yyyyMMdd"), "yyyy-MM")


def run_monthly_reports(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    output: str,
    overwrite: bool = False,
    min_count: int = 10,
) -> DataFrame:
    """Quarantine and the three reports per staged month, under ``output/<month>/``.

    Lines belong to the month of their file's day.  They are collapsed per file
    before the files' months are joined, and one summary serves every month, as does
    one table of stored lines; the month list itself is tiny (one entry per calendar month).
    """
    base = output.rstrip("/")
    valid, rejects = _stored(spark, lines)
    months_of = files.select("file_id", file_month().alias("month"))
    keys = ("month", *REPORT_FIELDS, "status")
    per_file = summarize(valid, ("file_id",)).join(months_of, "file_id")
    summary = materialize(spark, per_file.groupBy(*keys).agg(F.sum(WEIGHT).alias(WEIGHT)))
    rejected = rejects.join(months_of, "file_id").select("month", *parse.QUARANTINE_COLUMNS)
    months = sorted(r.month or "unknown" for r in months_of.select("month").distinct().collect())
    names = ["task1", "task2", "task3", "rejects"]
    if not overwrite:
        sinks.refuse_existing(spark, [f"{base}/{m}/{n}" for m in months for n in names])
    counts = []
    for month in months:
        own = F.col("month").isNull() if month == "unknown" else F.col("month") == month
        outputs = report_tables(summary.where(own), min_count)
        outputs["rejects"] = (rejected.where(own).drop("month"), "parquet")
        for name in names:
            df, kind = outputs[name]
            _write(df, kind, f"{base}/{month}/{name}", overwrite)
            written = spark.read.parquet(f"{base}/{month}/{name}") if kind == "parquet" else df
            counts.append((None if month == "unknown" else month, name, written.count()))
    return spark.createDataFrame(counts, MONTHLY_RESULT_SCHEMA)


def main(argv: Sequence[str] | None = None) -> None:
    """``spark-submit logsift/plans/batch.py INPUT... OUTPUT``: the report batch."""
    from logsift.session import build_session
    from logsift.sources.text import read_logs, with_line_numbers

    ap = argparse.ArgumentParser(description="Access-log reports: server errors, daily profile, rolling errors")
    ap.add_argument("input", nargs="+", help="log files, folders or globs (plain or .gz)")
    ap.add_argument("output", help="folder receiving task1, task2, task3 (and rejects)")
    ap.add_argument("--quarantine", action="store_true", help="set malformed lines aside instead of failing")
    ap.add_argument("--overwrite", action="store_true", help="replace existing report folders")
    ap.add_argument("--min-count", type=int, default=10)
    args = ap.parse_args(argv)
    spark = build_session("logsift-reports")
    lines = with_line_numbers(read_logs(spark, args.input, with_path=True)).withColumnRenamed("file_path", "file_id")
    run_reports(spark, lines, args.output, args.quarantine, args.overwrite, args.min_count).show()


if __name__ == "__main__":
    main()
