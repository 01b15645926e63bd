"""Client hosts, URLs and response sizes.

One client host (a caching proxy, say) may send a large share of all lines,
and one path may take a large share of requests.  Every job here therefore
aggregates to (key, count) with map-side partial aggregation before any
shuffle, so a hot host or URL reaches the reducers as one partial row per
task rather than as its raw lines.  Day-level totals are computed as their
own small aggregate and joined back, never as a window over all hosts of a
day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.session import materialize


def host_day_counts(requests: DataFrame) -> DataFrame:
    """Lines per (local day, client host)."""
    return requests.groupBy("date", "host").agg(F.count(F.lit(1)).alias("requests"))


def daily_unique_hosts(requests: DataFrame) -> DataFrame:
    """Exact distinct hosts per day, with the busiest host's share of requests."""
    return (
        host_day_counts(requests)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("hosts"),
            F.sum("requests").cast("bigint").alias("requests"),
            F.max("requests").alias("_top"),
        )
        .select("date", "hosts", "requests", (F.col("_top") / F.col("requests")).alias("top_share"))
    )


def top_hosts_daily(requests: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest hosts per day (ties by host) and their share of the day."""
    counts = materialize(requests.sparkSession, host_day_counts(requests))
    order = Window.partitionBy("date").orderBy(F.col("requests").desc(), F.col("host").asc())
    leaders = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.groupBy("date").agg(F.sum("requests").alias("_day"))
    return leaders.join(totals, "date").select(
        "date",
        F.col("rank").cast("int").alias("rank"),
        "host",
        "requests",
        (F.col("requests") / F.col("_day")).alias("share"),
    )


def bytes_by_url(requests: DataFrame) -> DataFrame:
    """Requests and bytes served per URL (null URLs left out)."""
    return (
        requests.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_total"),
            F.max("bytes").alias("bytes_max"),
        )
    )


def approx_distinct_hosts_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct hosts per day, with exact request counts."""
    return requests.groupBy("date").agg(
        F.approx_count_distinct("host", rsd).cast("bigint").alias("hosts_estimate"),
        F.count(F.lit(1)).alias("requests"),
    )


def approx_distinct_urls_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct URLs and distinct failing URLs per day."""
    return requests.groupBy("date").agg(
        F.approx_count_distinct("url", rsd).cast("bigint").alias("urls_estimate"),
        F.approx_count_distinct(F.when(clf.is_error(), F.col("url")), rsd)
        .cast("bigint")
        .alias("error_urls_estimate"),
    )


def approx_bytes_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response size per day.

    ``percentile_approx`` returns values present in the data with a rank
    error of at most n / ``accuracy``.
    """
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    return (
        requests.where(F.col("bytes").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "date",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_urls(requests: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """URLs taking at least ``share`` of a month's lines, with their estimated counts.

    Each task and month keeps ``counters`` URL counters, whatever the number of
    URLs, so a count is off by at most that fraction of the month's lines.  URLs
    from three quarters of the share on are listed, which leaves room for the error.
    """
    most = round(2 / share)
    with_month = requests.where(F.col("url").isNotNull()).withColumn("month", clf.month_of("date"))
    top = with_month.groupBy("month").agg(
        F.expr(f"approx_top_k(url, {most}, {counters})").alias("_top"), F.count(F.lit(1)).alias("_n")
    )
    return (
        top.select("month", "_n", F.explode("_top").alias("_url"))
        .where(F.col("_url.count") >= F.col("_n") * F.lit(0.75 * share))
        .select("month", F.col("_url.item").alias("url"), F.col("_url.count").cast("bigint").alias("count_estimate"))
    )
