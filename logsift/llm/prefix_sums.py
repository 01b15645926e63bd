"""Running totals inside groups of any size, without putting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group are dealt over 2 ** 12 slices of their spread value.
SLICE_BITS = 12


def total_before(rows: DataFrame, group: str, spread: Column, amount: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows of the same ``group``
    that stand before this one.

    Rows of a group are ordered by ``spread``, a long that is spread evenly
    over its range (a hash).  Each slice of that range is summed on its own, so a
    group holding most of the table still runs in thousands of tasks.  Equal
    rows get different totals.  ``rows`` is read twice and should be
    materialised; ``group`` must not be null.
    """
    kept = rows.columns
    cut = rows.select("*", spread.alias("_spread"), amount.cast("long").alias("_amount")).withColumn(
        "_slice", F.shiftrightunsigned("_spread", 64 - SLICE_BITS)
    )
    sliced = cut.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_of")).agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.select("_group", "_of", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_slice").orderBy("_spread").rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(starts, (F.col(group) == F.col("_group")) & (F.col("_slice") == F.col("_of")))
        .select(*kept, (F.col("_start") + F.col("_inside")).alias(name))
    )
