"""Where visitors end up: URLs ranked by the steps that lead to them.

A URL's importance is what a walker would give it who mostly follows the visitors' steps and
now and then starts anywhere.  Steps count by the number of hosts that took them, so a single
busy client decides nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import materialize

#: Chance that the walker follows a step instead of starting anew.
FOLLOW = 0.85


def page_importance(transitions: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """(url, importance) of every URL in a step (from_url, to_url, hosts) between two URLs; values sum to 1.

    Values are passed on along the steps until none changes by more than ``tolerance`` of itself.
    URLs that lead nowhere pass theirs on to all.
    """
    spark = transitions.sparkSession
    steps = transitions.where("from_url != to_url")
    out = steps.groupBy("from_url").agg(F.sum("hosts").alias("total"))
    share = F.col("hosts") / F.col("total")
    links = materialize(spark, steps.join(out, "from_url").select("from_url", "to_url", share.alias("share")))
    ends = links.select(F.col("from_url").alias("url"), F.lit(True).alias("leads")).union(
        links.select(F.col("to_url").alias("url"), F.lit(False).alias("leads"))
    )
    urls = materialize(spark, ends.groupBy("url").agg(F.bool_or("leads").alias("leads")))
    count = urls.count()
    ranks = urls.withColumn("importance", F.lit(1.0 / max(1, count)))
    stuck = urls.where(~F.col("leads")).count() / max(1, count)
    while count:
        passed = links.join(ranks, F.col("from_url") == F.col("url")).groupBy(F.col("to_url").alias("url")).agg(
            F.sum(F.col("importance") * F.col("share")).alias("passed")
        )
        value = F.lit((1 - FOLLOW) / count + FOLLOW * stuck / count) + FOLLOW * F.coalesce("passed", F.lit(0.0))
        moved = materialize(
            spark, ranks.join(passed, "url", "left").select("url", "leads", F.col("importance").alias("before"), value.alias("importance"))
        )
        change = F.max(F.abs(F.col("importance") - F.col("before")) / F.col("importance"))
        state = moved.agg(change.alias("change"), F.sum(F.when(~F.col("leads"), F.col("importance"))).alias("stuck")).first()
        ranks, stuck = moved.drop("before"), state["stuck"] or 0.0
        if state["change"] <= tolerance:
            break
    return ranks.select("url", "importance")
