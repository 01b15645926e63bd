"""URLs that fail together: groups of endpoints whose server errors fall in the same hours.

Two URLs are linked if the cosine of their hourly error counts reaches a limit, and a cluster is
what links join.  Hours are put in one order, those in which few URLs fail first.  Going
through a URL's hours in that order, there is a point from which the rest of its series is too
small to reach the limit with any other; linked URLs share an hour before that point in both.
So only URLs that share such an hour are compared, and an hour in which very many URLs fail is
dealt over tasks as pairs of blocks.  A task returns each URL's place in what its links join,
never the links themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.session import materialize

#: URLs in a block; two blocks at most meet in a task.
BLOCK = 1_000


def hourly_errors(requests: DataFrame, min_errors: int) -> DataFrame:
    """Per URL with enough server errors: id, url, server_errors, and its hours with their share of the series' length."""
    hour = F.floor(F.unix_seconds("instant") / 3600).cast("int")
    failed = requests.where(clf.is_server_error() & F.col("url").isNotNull())
    counts = failed.groupBy("url", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    series = counts.groupBy("url").agg(F.sum("n").alias("server_errors"), F.collect_list(F.struct("hour", "n")).alias("cells"))
    series = series.where(F.col("server_errors") >= min_errors)
    length = F.sqrt(F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["n"].cast("double") * c["n"]))
    unit = F.transform("cells", lambda c: F.struct(c["hour"].alias("hour"), (c["n"] / length).alias("share")))
    return series.select(F.monotonically_increasing_id().alias("id"), "url", "server_errors", unit.alias("cells"))


def _meetings(series: DataFrame, alike: float) -> DataFrame:
    """Series sent to every task (hour, low, high) where they may meet one that they are linked to."""
    cells = series.select("id", F.explode("cells").alias("cell")).select("id", "cell.*")
    common = cells.groupBy("hour").agg(F.count(F.lit(1)).alias("urls"))
    onward = Window.partitionBy("id").orderBy("urls", "hour").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum(F.col("share") * F.col("share")).over(onward)
    early = cells.join(common, "hour").withColumn("rest", rest).where(F.col("rest") >= alike * alike - 1e-9).select("id", "hour")
    blocks = early.groupBy("hour").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = early.join(blocks, "hour").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pairs = dealt.select("id", "hour", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return pairs.join(series.select("id", "cells"), "id")


def joined(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links the first row that it is joined to."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(linked)).min(axis=1)
        least = np.minimum(label, least)
        least = least[least]
        if np.array_equal(least, label):
            return label
        label = least


def _compare(alike: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        sizes = rows["cells"].map(len).to_numpy()
        cells = [cell for series in rows["cells"] for cell in series]
        hours, at = np.unique([cell["hour"] for cell in cells], return_inverse=True)
        table = np.zeros((len(ids), len(hours)))
        table[np.repeat(np.arange(len(ids)), sizes), at] = [cell["share"] for cell in cells]
        first = ids[joined(table @ table.T >= alike - 1e-9)]
        return pd.DataFrame({"id": ids, "to": first})[ids != first]

    return compare


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, cluster) of every id in ``links`` (id, to), cluster being the smallest id that links lead to."""
    spark = links.sparkSession
    both = materialize(spark, links.union(links.select("to", "id")).distinct())
    labels = materialize(spark, both.groupBy("id").agg(F.least("id", F.min("to")).alias("cluster")))
    while True:
        near = both.join(labels.select(F.col("id").alias("to"), "cluster"), "to").groupBy("id").agg(F.min("cluster").alias("near"))
        least = labels.join(near, "id").select("id", "cluster", F.least("cluster", "near").alias("near"))
        # What the smallest neighbour has reached is reached as well, which halves long chains.
        beyond = labels.select(F.col("id").alias("near"), F.col("cluster").alias("beyond"))
        moved = materialize(spark, least.join(beyond, "near").select("id", "cluster", F.least("near", "beyond").alias("new")))
        labels = moved.select("id", F.col("new").alias("cluster"))
        if moved.where("new < cluster").isEmpty():
            return labels


def error_burst_clusters(requests: DataFrame, alike: float = 0.5, min_errors: int = 10) -> DataFrame:
    """(url, cluster, server_errors) of URLs with at least ``min_errors`` server errors.

    URLs share a cluster if links of a cosine of at least ``alike`` join them, directly
    or through others.  A URL without links is a cluster of its own.
    """
    series = materialize(requests.sparkSession, hourly_errors(requests, min_errors))
    meetings = _meetings(series, alike).groupBy("hour", "low", "high")
    clusters = smallest_reachable(meetings.applyInPandas(_compare(alike), "id long, to long"))
    return series.join(clusters, "id", "left").select("url", F.coalesce("cluster", "id").alias("cluster"), "server_errors")
