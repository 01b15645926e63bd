"""Traffic profiles by day, hour, week and month.

All take the request table (``operators.parse``; ``with_details`` where a
profile needs the instant, host or size).  Aggregations group on small keys
(days, hours, status classes, months), so partial aggregation collapses the
traffic map-side and the shuffle carries only the partial groups.  The few
steps that need an ordered series (streaks, spikes) run on one row per
calendar day, a table whose size is bounded by the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.session import materialize


def daily_profile_utc(requests: DataFrame, min_count: int = 10) -> DataFrame:
    """Daily profile keyed by the UTC day of each stamp instead of the written day."""
    return (
        requests.withColumn("utc_date", clf.utc_date("instant"))
        .groupBy("utc_date", "method", "code")
        .agg(F.count("method").alias("count"))
        .where(F.col("count") >= min_count)
    )


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Requests and 4xx/5xx errors per local day and written hour."""
    return requests.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("requests"), clf.count_if(clf.is_error()).alias("errors")
    )


def daily_error_rate(requests: DataFrame) -> DataFrame:
    """Share of each day's requests that failed with a 4xx or 5xx status."""
    return (
        requests.groupBy("date")
        .agg(F.count(F.lit(1)).alias("requests"), clf.count_if(clf.is_error()).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def status_class_daily(requests: DataFrame) -> DataFrame:
    """Lines per day and status class (1xx-5xx, other)."""
    return (
        requests.withColumn("status_class", clf.status_class())
        .groupBy("date", "status_class")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def week_start(date_col: str = "date") -> F.Column:
    """Monday on or before the date."""
    return F.next_day(F.date_sub(F.col(date_col), 7), "Mon")


def weekly_errors_tumbling(requests: DataFrame) -> DataFrame:
    """Requests, client and server errors per Monday-to-Sunday week."""
    return (
        requests.withColumn("week_start", week_start())
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            clf.count_if(clf.is_client_error()).alias("client_errors"),
            clf.count_if(clf.is_server_error()).alias("server_errors"),
        )
    )


def odd_status_codes(requests: DataFrame) -> DataFrame:
    """Daily counts of status fields that are not three digits from 100 to 599."""
    c = F.col("code")
    normal = c.rlike(r"^[0-9]{3}$") & (c >= F.lit("100")) & (c <= F.lit("599"))
    return (
        requests.where(~normal | c.isNull())
        .groupBy("date", "code")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def irregular_requests_daily(requests: DataFrame) -> DataFrame:
    """Daily counts of blank requests, requests without a verb and lower-case verbs."""
    m = F.col("method")
    kind = (
        F.when(m.isNull(), F.lit("blank_request"))
        .when(m == F.lit("NONE"), F.lit("no_method"))
        .when(m != F.upper(m), F.lit("lower_case_method"))
    )
    return (
        requests.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .groupBy("date", "kind")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def method_mix_monthly(requests: DataFrame) -> DataFrame:
    """Share of each month's lines per method (exact text; NONE and null included)."""
    per_method = materialize(
        requests.sparkSession,
        requests.withColumn("month", clf.month_of("date"))
        .groupBy("month", "method")
        .agg(F.count(F.lit(1)).alias("lines")),
    )
    totals = per_method.groupBy("month").agg(F.sum("lines").alias("_month_lines"))
    return per_method.join(totals, "month").select(
        "month", "method", "lines", (F.col("lines") / F.col("_month_lines")).alias("share")
    )


def top_not_found_urls(requests: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` URLs most often answered with 404 per month, ties by URL.

    The rank filter lets Spark keep only the leading rows of every month in
    each task before the shuffle, so a month's long tail never gathers in
    one task.
    """
    counted = (
        requests.where((F.col("code") == F.lit("404")) & F.col("url").isNotNull())
        .withColumn("month", clf.month_of("date"))
        .groupBy("month", "url")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = Window.partitionBy("month").orderBy(F.col("count").desc(), F.col("url").asc())
    return (
        counted.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int").alias("rank"), "url", "count")
    )


def monthly_server_errors(requests: DataFrame) -> DataFrame:
    """Server errors per month and endpoint, with the previous month's count."""
    per_month = materialize(
        requests.sparkSession,
        requests.where(clf.is_server_error())
        .withColumn("month", clf.month_of("date"))
        .groupBy("month", "method", "url")
        .agg(F.count("method").alias("count")),
    )
    previous = per_month.select(
        F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM").alias(
            "_month"
        ),
        F.col("method").alias("_method"),
        F.col("url").alias("_url"),
        F.col("count").alias("previous_count"),
    )
    joined = per_month.join(
        previous,
        (per_month["month"] == previous["_month"])
        & per_month["method"].eqNullSafe(previous["_method"])
        & per_month["url"].eqNullSafe(previous["_url"]),
        "left",
    )
    return joined.select(
        "month", "method", "url", "count", F.coalesce(F.col("previous_count"), F.lit(0)).alias("previous_count")
    )


def daily_series(requests: DataFrame, condition: F.Column) -> DataFrame:
    """Per local day: all lines and the lines meeting ``condition``."""
    return requests.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"), clf.count_if(condition).alias("matching")
    )


def error_streaks(requests: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Maximal runs of consecutive days whose 5xx share reaches ``threshold``.

    Runs are found on the per-day table (one row per calendar day): bad days
    minus their position among bad days give a constant run key.
    """
    days = daily_series(requests, clf.is_server_error()).withColumnRenamed("matching", "server_errors")
    bad = days.where(F.col("server_errors") >= F.col("requests") * F.lit(threshold))
    ordered = Window.orderBy("date")
    runs = bad.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(ordered).cast("int")))
    return runs.groupBy("_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("server_errors").cast("bigint").alias("server_errors"),
        F.sum("requests").cast("bigint").alias("requests"),
    ).drop("_run")


def error_spike_days(requests: DataFrame, sigmas: float = 3.0, history_days: int = 7) -> DataFrame:
    """Days whose 5xx count exceeds the previous week's mean by ``sigmas`` deviations.

    Days without lines inside the observed span count as zero; the filled
    calendar is built from the span's first and last day.
    """
    days = materialize(
        requests.sparkSession,
        daily_series(requests, clf.is_server_error()).select("date", F.col("matching").alias("server_errors")),
    )
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    filled = calendar.join(days, "date", "left").select(
        "date", F.coalesce(F.col("server_errors"), F.lit(0)).cast("bigint").alias("server_errors")
    )
    history = Window.orderBy("date").rowsBetween(-history_days, -1)
    scored = filled.select(
        "date",
        "server_errors",
        F.count(F.lit(1)).over(history).alias("_n"),
        F.avg("server_errors").over(history).alias("baseline_mean"),
        F.stddev_pop("server_errors").over(history).alias("baseline_sd"),
    )
    return scored.where(
        (F.col("_n") == history_days)
        & (F.col("server_errors") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd"))
        & (F.col("server_errors") > 0)
    ).select("date", "server_errors", "baseline_mean", "baseline_sd")


def peak_minute_daily(requests: DataFrame) -> DataFrame:
    """Busiest minute of each UTC day (ties to the earliest) and the day's total."""
    per_minute = (
        requests.withColumn("minute", clf.truncate_seconds("instant", 60))
        .groupBy("minute")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_minute.groupBy(clf.utc_date("minute").alias("utc_date")).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("minute").alias("minute"))).alias("_best"),
        F.sum("n").cast("bigint").alias("day_requests"),
    )
    return best.select(
        "utc_date",
        F.col("_best.minute").alias("peak_minute"),
        (-F.col("_best.neg")).cast("bigint").alias("requests"),
        "day_requests",
    )
