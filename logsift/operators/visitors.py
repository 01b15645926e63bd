"""Visitors of any two periods, told from small summaries of each day.

A day's hosts are kept as a theta sketch of bounded size.  Sketches of several days can be
merged, and those of two periods intersected, so no question needs the log again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch keeps up to 2 ** 15 hosts' hashes; estimates are then within 1.2% in 19 of 20 cases.
SKETCH_BITS = 15


def daily_hosts(requests: DataFrame) -> DataFrame:
    """(date, hosts): one sketch of the client hosts of each local day."""
    return requests.groupBy("date").agg(F.theta_sketch_agg("host", SKETCH_BITS).alias("hosts"))


def weeks(days: list[dt.date]) -> list[dt.date]:
    """Mondays of the weeks that the days lie in."""
    return sorted({day - dt.timedelta(days=day.weekday()) for day in days})


def returning_hosts(sketches: DataFrame, periods: list[tuple[dt.date, dt.date, dt.date, dt.date]]) -> DataFrame:
    """Estimated hosts of two periods each, and of both.

    ``periods`` are (first_start, first_end, later_start, later_end), ends included; those without
    a stored day in either part give no row.
    """
    names = ["first_start", "first_end", "later_start", "later_end"]
    asked = sketches.sparkSession.createDataFrame(periods, ", ".join(f"{n} date" for n in names))
    sides = F.array(
        *[F.struct(F.lit(side == "first").alias("first"), F.sequence(f"{side}_start", f"{side}_end").alias("dates")) for side in ("first", "later")]
    )
    days = asked.select(*names, F.explode(sides).alias("side")).select(*names, "side.first", F.explode("side.dates").alias("date"))
    merged = days.join(sketches, "date").groupBy(*names, "first").agg(F.theta_union_agg("hosts", SKETCH_BITS).alias("hosts"))
    side = {True: F.any_value(F.when(F.col("first"), F.col("hosts")), True), False: F.any_value(F.when(~F.col("first"), F.col("hosts")), True)}
    both = merged.groupBy(*names).agg(side[True].alias("a"), side[False].alias("b")).where("a is not null and b is not null")
    return both.select(
        *names,
        F.theta_sketch_estimate("a").alias("first_hosts"),
        F.theta_sketch_estimate("b").alias("later_hosts"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("returning_hosts"),
    )


def weekly_returns(sketches: DataFrame) -> DataFrame:
    """Hosts that come back, for every two weeks (Monday to Sunday) with stored days."""
    mondays = weeks([row["date"] for row in sketches.select("date").distinct().collect()])
    week = dt.timedelta(days=6)
    pairs = [(a, a + week, b, b + week) for i, a in enumerate(mondays) for b in mondays[i + 1 :]]
    return returning_hosts(sketches, pairs).select(
        F.col("first_start").alias("first_week"), F.col("later_start").alias("later_week"), "first_hosts", "later_hosts", "returning_hosts"
    )
