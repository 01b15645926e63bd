"""One log of the whole site: the lines of all servers in true time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.operators import deliveries, parse
from logsift.session import materialize

MERGED_COLUMNS = ["position", "utc_date", "file_name", "line_no", "value"]


def in_time_order(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every valid original line with its 1-based ``position`` in the merged log.

    Lines are dealt by ranges of time and sorted within each, so all tasks share the work;
    a range's lines are then numbered on from the number of lines before it.  Lines of the same
    instant follow their file's name and their place in it.
    """
    spark, order = lines.sparkSession, ["instant", "file_name", "line_no"]
    valid = parse.parse_logs(deliveries.dedup_lines(lines, files)).select(
        clf.stamp_instant("value").alias("instant"), "file_name", "line_no", "value"
    )
    ranged = materialize(spark, valid).repartitionByRange(*order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id()
    sorted_lines = materialize(spark, ranged.select("*", row.alias("row"), F.shiftrightunsigned(row, 33).alias("part")))
    parts = sorted_lines.groupBy("part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("start"))
    # A row per task of the sort.
    placed = sorted_lines.join(F.broadcast(starts), "part")
    return placed.select(
        (F.col("start") + F.col("row") - F.col("first") + 1).alias("position"), clf.utc_date("instant").alias("utc_date"), "file_name", "line_no", "value"
    )


def merge_site_log(spark: SparkSession, lines: DataFrame, files: DataFrame, output: str) -> DataFrame:
    """Writes the merged log as text, a folder ``utc_date=<day>`` per UTC day, and returns its lines.

    Days, the files in them by name, and their lines, read in order, are the merged log.
    """
    merged = in_time_order(lines, files)
    by_day = merged.sortWithinPartitions("utc_date", "position").select("utc_date", "value")
    by_day.write.partitionBy("utc_date").option("lineSep", "\n").text(output)
    return merged
