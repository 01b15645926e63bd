"""Structured Streaming jobs over arriving log lines.

Lines arrive as Parquet files in a landing folder (the collector's drop
zone), read with a fixed schema.  Every job keeps its progress in a
checkpoint folder, so it can be stopped and restarted at any point:

* appended outputs (parsed requests, rejects) use the file sink, whose
  commit log makes each micro-batch appear exactly once;
* maintained result tables (reports kept current) run their aggregation in
  update mode and write each micro-batch's changed rows through
  ``changelog``, which makes replays harmless;
* visits are summed up from stored parts, so late lines join them at any time;
* watermarked windows bound their state with a lateness limit.

``start_*`` functions return the started ``StreamingQuery``; callers choose
the trigger (``availableNow`` drains what has landed and stops).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions import clf
from logsift.operators import parse, sessions
from logsift.streaming import changelog

LINE_SCHEMA = "file_id bigint, line_no bigint, value string, received_at timestamp"
STREAM_REQUEST_COLUMNS = parse.REQUEST_COLUMNS + ["received_at"]
STREAM_REJECT_COLUMNS = parse.QUARANTINE_COLUMNS + ["received_at"]


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of the lines landing in ``landing`` (Parquet files)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_parse_append(
    lines: DataFrame, table: str, rejects: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Appends valid lines to a request table and malformed ones, with their reason, to ``rejects``.

    Both tables of a micro-batch are committed together; read them with :func:`parsed_tables`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = {
            table: parse.parse_logs(batch).select(*STREAM_REQUEST_COLUMNS),
            rejects: parse.quarantine_lines(batch).select(*STREAM_REJECT_COLUMNS),
        }
        changelog.append_tables(parts, f"{table.rstrip('/')}/commits", batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def parsed_tables(spark: SparkSession, table: str, rejects: str) -> tuple[DataFrame, DataFrame]:
    """The request table and the rejects that :func:`start_parse_append` has committed."""
    commits = f"{table.rstrip('/')}/commits"
    requests, bad = (changelog.committed_rows(spark, path, commits) for path in (table, rejects))
    return requests.select(*STREAM_REQUEST_COLUMNS), bad.select(*STREAM_REJECT_COLUMNS)


def start_quarantine(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends malformed lines with their reason to a Parquet rejects table."""
    rejects = parse.quarantine_lines(lines).select(*STREAM_REJECT_COLUMNS)
    writer = rejects.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(table)


def _maintain(aggregated: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog.batch_writer(table))
    )
    return _trigger(writer, available_now).start()


def start_server_errors(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps 5xx counts per (method, url) current; no line is dropped."""
    counts = (
        parse.parse_logs(lines)
        .where(clf.is_server_error())
        .groupBy("method", "url")
        .agg(F.count("method").alias("count"))
    )
    return _maintain(counts, table, checkpoint, available_now)


def start_daily_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps per (day, method, status text) counts current, late days included."""
    counts = parse.parse_logs(lines).groupBy("date", "method", "code").agg(F.count("method").alias("count"))
    return _maintain(counts, table, checkpoint, available_now)


def start_hourly_requests(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps requests and errors per (local day, hour) current."""
    counts = (
        parse.with_details(parse.parse_logs(lines))
        .groupBy("date", "hour")
        .agg(F.count(F.lit(1)).alias("requests"), clf.count_if(clf.is_error()).alias("errors"))
    )
    return _maintain(counts, table, checkpoint, available_now)


def _event_day(requests: DataFrame) -> DataFrame:
    """Adds ``event_day``: the line's local day as the instant of its UTC midnight.

    Windows and watermarks need an instant; UTC midnight keeps window
    boundaries on whole days whatever the session time zone.
    """
    return requests.withColumn("event_day", F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400))


def _day_of(instant: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(instant)) / 86400).cast("int"))


def _window_counts(requests: DataFrame, days: int, slide_days: int) -> DataFrame:
    window = F.window(F.col("event_day"), f"{days} days", f"{slide_days} days")
    return (
        requests.where(clf.is_error())
        .groupBy(window.alias("window"))
        .agg(F.count("url").alias("error_count"))
        .select(
            _day_of("window.start").alias("window_start"),
            _day_of("window.end").alias("window_end"),
            "error_count",
        )
    )


def start_rolling_errors(
    lines: DataFrame, table: str, checkpoint: str, days: int = 7, slide_days: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keeps sliding error windows current, counting every late line."""
    requests = _event_day(parse.parse_logs(lines))
    return _maintain(_window_counts(requests, days, slide_days), table, checkpoint, available_now)


def start_rolling_errors_watermarked(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "2 days",
    days: int = 7,
    slide_days: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Sliding error windows with state bounded by a lateness limit on the line's day.

    The watermark trails the largest day seen in earlier micro-batches by
    ``lateness``; windows ending before it are finalised and dropped from
    state, and lines for them may be ignored.
    """
    requests = _event_day(parse.parse_logs(lines)).withWatermark("event_day", lateness)
    return _maintain(_window_counts(requests, days, slide_days), table, checkpoint, available_now)


def start_error_alerts(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    min_requests: int = 20,
    min_share: float = 0.05,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintains per UTC hour request and 5xx counts; alert rows are those at the threshold.

    Every changed hour is recorded, so an hour can be read as alerting as
    soon as it crosses the threshold and stays exact as lines keep coming.
    """
    hours = (
        parse.with_details(parse.parse_logs(lines))
        .withColumn("hour_start", clf.truncate_seconds("instant", 3600))
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("requests"), clf.count_if(clf.is_server_error()).alias("server_errors"))
        .withColumn(
            "alerting",
            (F.col("requests") >= min_requests) & (F.col("server_errors") >= F.col("requests") * F.lit(min_share)),
        )
    )
    return _maintain(hours, table, checkpoint, available_now)


def start_host_sessions(
    lines: DataFrame, table: str, checkpoint: str, gap_seconds: int = sessions.GAP_SECONDS, available_now: bool = True
) -> StreamingQuery:
    """Adds each micro-batch's lines, summed up per host, half hour and URL, to the parts of visits.

    Read the visits with :func:`host_visits`.  No state is kept between batches and
    no line is too late, so visits do not depend on how lines fall into batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        requests = parse.with_details(parse.parse_logs(batch))
        parts = sessions.visit_parts(requests, gap_seconds, F.max("received_at").alias("received_at"))
        changelog.append_batch(parts, table, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def host_visits(
    spark: SparkSession, table: str, gap_seconds: int = sessions.GAP_SECONDS, lateness_days: int = 30
) -> DataFrame:
    """Visits from all lines that have arrived, with ``open`` for those that may still grow.

    A visit closes once lines arrive that were received more than ``lateness_days``
    after its end and the gap.  Should an even later line come, it is counted all the same.
    """
    parts = changelog.committed_rows(spark, table)
    if parts is None:
        raise FileNotFoundError(f"no committed batches under {table}")
    latest = parts.agg(F.max("received_at")).first()[0]
    closes = F.unix_seconds("session_end") + gap_seconds + lateness_days * 86400
    return sessions.visits(parts, gap_seconds).withColumn("open", closes >= F.unix_seconds(F.lit(latest).cast("timestamp")))


#: File names fall into this many groups, by which emitted lines are looked up.
NAME_GROUPS = 4096


def dedup_batch(seen_table: str, files: DataFrame, retention_days: int = 30):
    """``foreachBatch`` function keeping each (file_name, line_no) once, first arrival first.

    Within a micro-batch the earliest arrival wins (received_at, then
    file_id).  Keys already emitted within ``retention_days`` of arrival
    time (read back from the committed output itself) are dropped.  The output is
    sorted by groups of file names, so the scan skips groups that the batch lacks.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        meta = files.select("file_id", "file_name", F.pmod(F.hash("file_name"), F.lit(NAME_GROUPS)).alias("name_group"))
        named = batch.join(meta, "file_id")
        firsts = (
            named.groupBy("name_group", "file_name", "line_no")
            .agg(F.min(F.struct("received_at", "file_id", "value")).alias("_first"))
            .select("name_group", "file_name", "line_no", "_first.file_id", "_first.value", "_first.received_at")
        )
        seen = changelog.committed_rows(batch.sparkSession, seen_table)
        if seen is not None:
            horizon, groups = named.agg(F.min("received_at"), F.collect_set("name_group")).first()
            if groups:
                recent = seen.where(
                    F.col("name_group").isin(groups)
                    & (F.col("received_at") >= F.lit(horizon) - F.expr(f"INTERVAL {retention_days} DAYS"))
                )
                firsts = firsts.join(recent.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        changelog.append_batch(firsts.sortWithinPartitions("name_group"), seen_table, batch_id)

    return write


def start_dedup(
    lines: DataFrame, files: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Drops repeated rows and redelivered lines from the arriving stream."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(dedup_batch(table, files))
    return _trigger(writer, available_now).start()
