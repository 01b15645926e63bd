"""Structuring raw log lines into the request table.

``parse_logs`` is a narrow transformation (no shuffle): each row gets its
rejection reason, invalid rows are dropped and the typed fields are added
with built-in expressions.  Other input columns pass through, so callers can
keep ``file_id``, ``line_no`` or ``received_at`` alongside the fields, and
the optimizer prunes whatever a later step does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from logsift.functions import clf

REQUEST_COLUMNS = ["file_id", "line_no", "date", "method", "url", "code", "status"]
QUARANTINE_COLUMNS = ["file_id", "line_no", "value", "reason"]


class MalformedLogError(ValueError):
    """Raised when strict validation meets a line that is not well formed."""


def with_reason(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``reason``: the first failed check, null for a well-formed line."""
    return lines.withColumn("reason", clf.rejection_reason(value))


def with_fields(valid: DataFrame, value: str = "value") -> DataFrame:
    """Adds date, method, url, code and status to rows already known valid."""
    req = valid.withColumn("_request", clf.request(value))
    out = req.withColumns(
        {
            "date": clf.local_date(value),
            "method": clf.method("_request"),
            "url": clf.url("_request"),
            "code": clf.code(value),
        }
    )
    return out.withColumn("status", clf.status("code")).drop("_request")


def parse_logs(lines: DataFrame, value: str = "value") -> DataFrame:
    """Valid lines with their typed fields; repeats stay, invalid lines drop out."""
    valid = lines.where(clf.rejection_reason(value).isNull())
    return with_fields(valid, value)


def with_details(requests: DataFrame, value: str = "value") -> DataFrame:
    """Adds host, bytes, instant (stamp with its own offset) and local hour.

    Only the columns a later step reads are computed; the rest are pruned.
    """
    return requests.withColumns(
        {
            "host": clf.host(value),
            "bytes": clf.bytes_sent(value),
            "instant": clf.stamp_instant(value),
            "hour": clf.local_hour(value),
        }
    )


def request_table(lines: DataFrame) -> DataFrame:
    """The request table in its published column order."""
    return parse_logs(lines).select(*REQUEST_COLUMNS)


def quarantine_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every malformed line with the first reason it fails validation."""
    checked = with_reason(lines, value)
    return checked.where(F.col("reason").isNotNull())


def malformed(row: Row) -> MalformedLogError:
    """The error that names a malformed line's reason, and its place where known."""
    where = ", ".join(f"{k}={v}" for k, v in row.asDict().items() if k != "reason")
    return MalformedLogError(f"malformed log line ({row['reason']}){': ' + where if where else ''}")


def require_valid(lines: DataFrame, value: str = "value") -> DataFrame:
    """Strict validation: fails on the first malformed line, else returns ``lines``.

    The check runs as its own distributed job before anything is returned,
    so the outcome never depends on which columns or rows a later step reads.
    """
    bad = (
        quarantine_lines(lines, value)
        .select(*[c for c in ("reason", "file_id", "line_no") if c in lines.columns or c == "reason"])
        .take(1)
    )
    if bad:
        raise malformed(bad[0])
    return lines
