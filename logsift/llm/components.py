"""Connected components of a graph given as links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import materialize


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Links the larger (``upward``) or smaller neighbours of each node to its smallest one."""
    both = links.select("a", "b") if not upward else links.select("a", "b").union(links.select("b", "a"))
    smallest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("least"))
    joined = both.join(smallest, F.col("a") == F.col("node"))
    moved = joined.where("b > a" if upward else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        moved = moved.union(smallest.select(F.col("node"), F.col("least")))
    return moved.where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node other than the roots themselves.

    ``links`` has two columns of one comparable type.  Alternates between linking
    a node's larger and its smaller neighbours to the smallest (Kiveris and others,
    Connected components in MapReduce and beyond, 2014) until nothing changes;
    each round is written to the checkpoint folder.  A node's links are only ever
    aggregated and joined, so a hub needs no task of its own.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    stars = materialize(spark, links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.toDF("node", "root")
        state = now
        stars = materialize(spark, _to_smallest(_to_smallest(stars, upward=True), upward=False))
