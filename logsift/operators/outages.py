"""Outages and the visits that they hurt.

An outage is a run of UTC hours in each of which a notable share of all requests fails.
Visits are built from sums per host and half hour.  As no half hour lies in two
hours, those sums also tell what a visit did during an outage, and lines are read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.operators import sessions
from logsift.session import materialize

HOUR = 3600
SLICES_AN_HOUR = HOUR // sessions.GAP_SECONDS


def outage_hours(parts: DataFrame, min_requests: int = 20, min_share: float = 0.05) -> DataFrame:
    """(hour, outage_start, outage_end) of every hour within an outage.

    ``parts`` are visit parts with ``failed``, the number of server errors.
    """
    hours = parts.groupBy(F.expr(f"slice div {SLICES_AN_HOUR}").alias("hour")).agg(
        F.sum("requests").alias("requests"), F.sum("failed").alias("failed")
    )
    bad = hours.where((F.col("requests") >= min_requests) & (F.col("failed") >= F.col("requests") * F.lit(min_share)))
    # One row per hour of the log's time span: few enough to be put in order by one task.
    run = bad.select("hour", (F.col("hour") - F.row_number().over(Window.orderBy("hour"))).alias("run"))
    whole = Window.partitionBy("run")
    return run.select(
        "hour",
        F.timestamp_seconds(F.min("hour").over(whole) * HOUR).alias("outage_start"),
        F.timestamp_seconds((F.max("hour").over(whole) + 1) * HOUR).alias("outage_end"),
    )


def visits_hit_by_outages(requests: DataFrame, min_requests: int = 20, min_share: float = 0.05) -> DataFrame:
    """One row per visit and outage that overlap, with the visit's requests meanwhile and those that failed.

    A visit that spans an outage has requests in it, since an outage is longer than the
    silence that ends a visit.
    """
    failed = clf.count_if(clf.is_server_error()).alias("failed")
    without_urls = requests.withColumn("url", F.lit(None).cast("string"))
    parts = materialize(requests.sparkSession, sessions.visit_parts(without_urls, sessions.GAP_SECONDS, failed))
    visits = parts.join(sessions.visit_starts(parts), ["host", "slice"])
    hours = outage_hours(parts, min_requests, min_share)
    ends = visits.groupBy("host", "session_start").agg(F.max("last").alias("session_end"))
    during = visits.withColumn("hour", F.expr(f"slice div {SLICES_AN_HOUR}")).join(hours, "hour")
    hurt = during.groupBy("host", "session_start", "outage_start", "outage_end").agg(
        F.sum("requests").alias("requests"), F.sum("failed").alias("failed")
    )
    return hurt.join(ends, ["host", "session_start"]).select(
        "host", "session_start", "session_end", "outage_start", "outage_end", "requests", "failed"
    )
