"""Work on a log that is already published or quarantined: month closing, recovered lines, public copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.operators import deliveries, parse
from logsift.session import materialize
from logsift.streaming import changelog

COUNT_KEYS = ["date", "method", "code"]


def cut_off(date: str = "date") -> Column:
    """When a month closes: 00:00 UTC on the second day after it, in microseconds."""
    return F.unix_date(F.date_add(F.last_day(date), 2)).cast("long") * 86_400_000_000


def month_close_corrections(spark: SparkSession, lines: DataFrame, files: DataFrame, store: str) -> DataFrame:
    """Publishes each month's counts at its cut-off and lists the counts that later lines changed.

    A month is published under ``store`` by the first run after its cut-off, that is, once any
    line has come in since.  Its published counts stay as they are; later runs publish the months
    that have closed meanwhile and compare the log as it is now with all published months.
    """
    requests = parse.parse_logs(deliveries.dedup_lines(lines, files))
    in_time = F.when(F.unix_micros("received_at") < cut_off(), F.col("method"))
    month = F.year("date") * 12 + F.month("date")
    counted = requests.groupBy(*COUNT_KEYS).agg(
        F.count("method").alias("final_count"), F.count(in_time).alias("published_count"), F.max(F.unix_micros("received_at")).alias("seen")
    )
    now = materialize(spark, counted.withColumns({"month": month, "closes": cut_off()}))
    latest = now.agg(F.max("seen")).first()[0]
    closed = [r["month"] for r in now.where(F.col("closes") <= latest).select("month").distinct().collect()]  # a row a month
    for number in sorted(closed):
        changelog.append_batch(now.where(F.col("month") == number).select(*COUNT_KEYS, "published_count"), store, number)
    stored = changelog.committed_rows(spark, store)
    if stored is None:
        return now.where(F.lit(False)).select(*COUNT_KEYS, "published_count", "final_count")
    published = [r["batch_id"] for r in stored.select("batch_id").distinct().collect()]
    first = stored.select(*[F.col(k).alias(f"_{k}") for k in COUNT_KEYS], F.col("published_count").alias("_first"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in COUNT_KEYS]
    compared = now.where(F.col("month").isin(published)).drop("published_count").join(first, same, "left")
    return compared.select(
        *COUNT_KEYS, F.coalesce("_first", F.lit(0)).cast("long").alias("published_count"), "final_count"
    ).where("published_count != final_count")


#: A line's head, and the referrer and agent that some servers add to it.
COMBINED = r'(?s)^(.*) "([^"]*)" "([^"]*)"\s*$'
RECOVERED = ["date", "method", "url", "code", "status", "referrer", "agent"]


def reread_rejects(lines: DataFrame) -> DataFrame:
    """Every malformed line, recovered if it is valid without its referrer and agent."""
    head = F.regexp_extract("value", COMBINED, 1)
    tried = parse.quarantine_lines(lines).withColumns(
        {
            "_head": head,
            "referrer": F.regexp_extract("value", COMBINED, 2),
            "agent": F.regexp_extract("value", COMBINED, 3),
        }
    )
    good = F.col("value").rlike(COMBINED) & clf.rejection_reason("_head").isNull()
    read = parse.with_fields(tried.withColumn("recovered", good), "_head")
    return read.select(
        "file_id",
        "line_no",
        "recovered",
        *[F.when(F.col("recovered"), F.col(c)).alias(c) for c in RECOVERED],
        F.when(~F.col("recovered"), F.col("reason")).alias("reason"),
    )


def reprocess_quarantine(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Adds valid and recovered requests to the stored request table, each file's once.

    A ledger beside the table names the files that it holds.  A run takes in the files that have
    arrived since the last one, so running again without new files adds nothing.
    Returns every malformed line of the whole log, see :func:`reread_rejects`.
    """
    base = table.rstrip("/")
    requests, ledger, commits = f"{base}/requests", f"{base}/files", f"{base}/commits"
    done = changelog.committed_rows(spark, ledger, commits)
    last = changelog.last_batch(spark, commits)
    number = 0 if last is None else last + 1
    files = lines.select("file_id").distinct()
    files = materialize(spark, files if done is None else files.join(done, "file_id", "left_anti"))
    if not files.isEmpty():
        new = lines.join(files, "file_id", "left_semi")
        recovered = reread_rejects(new).where("recovered").select(*parse.REQUEST_COLUMNS)
        changelog.append_tables({requests: parse.request_table(new).unionByName(recovered), ledger: files}, commits, number)
    return reread_rejects(lines)


def stored_requests(spark: SparkSession, table: str) -> DataFrame:
    """The request table that :func:`reprocess_quarantine` keeps."""
    base = table.rstrip("/")
    return changelog.committed_rows(spark, f"{base}/requests", f"{base}/commits").select(*parse.REQUEST_COLUMNS)


def publishable_lines(lines: DataFrame, key: str) -> DataFrame:
    """Valid lines with the client host replaced by a pseudonym and the user names removed.

    A pseudonym is a keyed SHA-256 of the host: the same under one key everywhere,
    and not to be worked out from a list of hosts without it.  From the stamp on, lines
    are unchanged, so all reports over the copy stay the same.  The key reaches the tasks as
    a row of data, so that no query plan or event log shows it.
    """
    keys = lines.sparkSession.createDataFrame([(key,)], "_key string")
    host = F.regexp_extract("value", r"^([^ \[]*)", 1)
    inner = F.sha2(F.concat("_key", F.lit(":inner:"), host), 256)
    pseudonym = F.concat(F.lit("h"), F.sha2(F.concat("_key", F.lit(":outer:"), inner), 256))
    rest = F.substr("value", clf.open_bracket("value"))
    valid = lines.where(clf.rejection_reason("value").isNull()).crossJoin(F.broadcast(keys))
    return valid.select("file_id", "line_no", F.concat(pseudonym, F.lit(" - - "), rest).alias("value"))


def publish_log(lines: DataFrame, path: str, key: str) -> DataFrame:
    """Writes the publishable copy as text under ``path`` and returns it."""
    copy = publishable_lines(lines, key)
    copy.select("value").write.option("lineSep", "\n").text(path)
    return copy
