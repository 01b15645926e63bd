"""Page templates: URLs that differ only in the numbers of their parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import materialize


def url_templates(requests: DataFrame, most: int = 5) -> DataFrame:
    """(url, template, requests) of every URL.

    A path is read segment by segment.  A segment's runs of digits become ``*`` if, among the URLs
    with the same template so far, more than ``most`` segments differ in such digits only.  A
    query string becomes ``?*``.

    All URLs move on by one segment at a time.  Those that share their template with too few
    others to be generalised further are done, so the number of steps follows
    the depth of the site's large folders, not the longest URL.
    """
    spark = requests.sparkSession
    counted = requests.where("url is not null").groupBy("url").agg(F.count(F.lit(1)).alias("requests"))
    path = F.substring_index("url", "?", 1)
    query = F.when(F.contains("url", F.lit("?")), "?*").otherwise("")
    left = materialize(
        spark, counted.select("url", "requests", query.alias("query"), F.split(path, "/").alias("parts"), F.lit(0).alias("at"), F.lit("").alias("head"))
    )
    done = None
    while True:
        # A head ends with "/", so it tells the place in the path as well.
        crowd = left.groupBy("head").agg((F.count(F.lit(1)) > most).alias("open"))
        marked = left.join(crowd, "head")
        ends = ~F.col("open") | (F.col("at") == F.size("parts"))
        rest = F.array_join(F.slice("parts", F.col("at") + 1, F.size("parts")), "/")
        whole = F.when(F.col("at") == F.size("parts"), F.expr("left(head, length(head) - 1)")).otherwise(F.concat("head", rest))
        ended = marked.where(ends).select("url", F.concat(whole, "query").alias("template"), "requests")
        done = ended if done is None else done.unionByName(ended)
        segment = F.get("parts", F.col("at"))
        onward = marked.where(~ends).drop("open").withColumn("segment", segment)
        onward = onward.withColumn("shape", F.regexp_replace("segment", "[0-9]+", "*"))
        shapes = onward.select("head", "shape", "segment").distinct().groupBy("head", "shape").agg(F.count(F.lit(1)).alias("kinds"))
        many = shapes.where(F.col("kinds") > most).select("head", "shape", F.lit(True).alias("general"))
        taken = F.when(F.col("general"), F.col("shape")).otherwise(F.col("segment"))
        left = materialize(
            spark,
            onward.join(many, ["head", "shape"], "left").select(
                "url", "requests", "query", "parts", (F.col("at") + 1).alias("at"), F.concat("head", taken, F.lit("/")).alias("head")
            ),
        )
        if left.isEmpty():
            return done
