"""The three core reports and their close relatives.

All reports take the request table (see ``operators.parse``).  A request is
counted through ``count(method)``, so lines
whose request was only spaces (method and url null) form their own group
with count 0 instead of disappearing.

Each report can also run on a pre-aggregated table: pass ``weight`` naming a
column that already holds the number of requests with a non-null method per
row.  The report batch uses this to read the log once, collapse it to a small
summary and derive all reports from that summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import clf


def _method_count(weight: str | None, source: str = "method") -> Column:
    if weight is None:
        return F.count(source)
    return F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")


def server_error_requests(requests: DataFrame) -> DataFrame:
    """Requests answered with a server error (500 <= status < 600)."""
    return requests.where(clf.is_server_error("status"))


def error_requests(requests: DataFrame) -> DataFrame:
    """Requests answered with a client or server error (400 <= status < 600)."""
    return requests.where(clf.is_error("status"))


def server_errors(requests: DataFrame, weight: str | None = None) -> DataFrame:
    """5xx responses per (method, url): ``(method, url, count)``, unordered."""
    return (
        server_error_requests(requests)
        .groupBy("method", "url")
        .agg(_method_count(weight).alias("count"))
    )


def daily_counts(requests: DataFrame, weight: str | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Requests per (day, method, status text) with no threshold."""
    return requests.groupBy(*keys, "date", "method", "code").agg(_method_count(weight).alias("count"))


def daily_profile(
    requests: DataFrame, min_count: int = 10, weight: str | None = None, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Requests per (day, method, status text), keeping groups of ``min_count`` or more."""
    return daily_counts(requests, weight, keys).where(F.col("count") >= min_count)


def sliding_windows(
    per_day: DataFrame,
    days: int = 7,
    slide_days: int = 1,
    keys: tuple[str, ...] = (),
    count: str = "n",
) -> DataFrame:
    """Sums a per-day count over ``days``-long windows sliding by ``slide_days``.

    Window starts are whole multiples of ``slide_days`` after 1970-01-01 and
    windows are ``[window_start, window_end)``; each day lands in every
    window covering it.  Windows without rows are absent; edge windows are
    kept.  The input holds one row per (keys, day), so the expansion is tiny.
    """
    if not (1 <= slide_days <= days):
        raise ValueError("need 1 <= slide_days <= days")
    window = F.window(F.col("date").cast("timestamp_ntz"), f"{days} days", f"{slide_days} days")
    return (
        per_day.groupBy(*keys, window.alias("window"))
        .agg(F.sum(count).cast("bigint").alias("error_count"))
        .select(
            *keys,
            F.col("window.start").cast("date").alias("window_start"),
            F.col("window.end").cast("date").alias("window_end"),
            "error_count",
        )
    )


def error_days(requests: DataFrame, weight: str | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """4xx and 5xx lines with a URL per (keys, day): ``n``."""
    return (
        error_requests(requests)
        .groupBy(*keys, "date")
        .agg(_method_count(weight, "url").alias("n"))
    )


def rolling_errors(
    requests: DataFrame,
    days: int = 7,
    slide_days: int = 1,
    weight: str | None = None,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """4xx and 5xx responses in ``days``-long windows sliding by ``slide_days``.

    Error lines are first counted per day (map-side combined), so the window
    expansion touches one row per day rather than one per request.
    """
    return sliding_windows(error_days(requests, weight, keys), days, slide_days, keys)


ROLLING_TEXT_FORMAT = "from:\t%s\tto:\t%s\tavg:\t%d\n"


def render_rolling_errors(windows: DataFrame) -> DataFrame:
    """The labelled text record of each window: ``(window_start, value)``.

    The label reads ``avg`` but the number is the window's error count.
    """
    return windows.select(
        "window_start",
        F.format_string(
            ROLLING_TEXT_FORMAT,
            F.col("window_start").cast("string"),
            F.col("window_end").cast("string"),
            F.col("error_count"),
        ).alias("value"),
    )


def endpoint_counts(requests: DataFrame) -> DataFrame:
    """All requests per (method, url) with their client and server errors."""
    return requests.groupBy("method", "url").agg(
        F.count(F.lit(1)).alias("requests"),
        clf.count_if(clf.is_client_error("status")).alias("client_errors"),
        clf.count_if(clf.is_server_error("status")).alias("server_errors"),
    )
