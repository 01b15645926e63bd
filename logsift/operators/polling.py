"""Clients that request at a fixed interval, such as monitors and scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import materialize

DAY = 86_400


def request_gaps(requests: DataFrame) -> DataFrame:
    """(host, gap, times): how often each number of seconds lay between two successive lines of a host.

    Lines are counted per second first.  Neighbours are found within each day, then between a day's
    last second and the first of the host's next one, so no task holds all of a busy host.
    """
    lines = requests.select("file_id", "line_no", "host", F.unix_seconds("instant").alias("second")).dropDuplicates(["file_id", "line_no"])
    seconds = lines.groupBy("host", "second").agg(F.count(F.lit(1)).alias("lines"))
    seconds = materialize(requests.sparkSession, seconds.withColumn("day", F.expr(f"second div {DAY}")))
    next_second = F.lead("second").over(Window.partitionBy("host", "day").orderBy("second"))
    within = seconds.select("host", (next_second - F.col("second")).alias("gap"), F.lit(1).alias("times"))
    days = seconds.groupBy("host", "day").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    next_day = F.lead("first").over(Window.partitionBy("host").orderBy("day"))
    between = days.select("host", (next_day - F.col("last")).alias("gap"), F.lit(1).alias("times"))
    same = seconds.where("lines > 1").select("host", F.lit(0).alias("gap"), (F.col("lines") - 1).alias("times"))
    gaps = within.unionByName(between).where("gap is not null").unionByName(same)
    return gaps.groupBy("host", "gap").agg(F.sum("times").alias("times"))


def polling_clients(requests: DataFrame, min_gaps: int = 20, slack: int = 2, min_share: float = 0.9) -> DataFrame:
    """(host, interval_seconds, gaps, regular_gaps) of hosts that keep to an interval.

    The interval is the median gap, the lower one of two.  Gaps are regular within ``slack`` seconds of
    it; a host is listed if ``min_share`` of at least ``min_gaps`` gaps are, and the interval is longer than ``slack``.
    """
    gaps = materialize(requests.sparkSession, request_gaps(requests))
    enough = gaps.groupBy("host").agg(F.sum("times").alias("gaps")).where(F.col("gaps") >= min_gaps)
    so_far = F.sum("times").over(Window.partitionBy("host").orderBy("gap"))
    middle = gaps.withColumn("so_far", so_far).join(enough, "host").where("so_far >= (gaps + 1) div 2")
    interval = middle.groupBy("host", "gaps").agg(F.min("gap").alias("interval_seconds")).where(F.col("interval_seconds") > slack)
    regular = F.sum(F.when(F.abs(F.col("gap") - F.col("interval_seconds")) <= slack, F.col("times")))
    found = gaps.join(interval, "host").groupBy("host", "interval_seconds", "gaps").agg(regular.alias("regular_gaps"))
    return found.where(F.col("regular_gaps") >= F.col("gaps") * F.lit(min_share))
