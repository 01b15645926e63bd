"""Shards documents along a Hilbert curve over their metadata.

Each metadata dimension is quantised to a few bits; the cells of that grid are
visited in Hilbert order, so a shard covers a compact region and a filter on any
of the dimensions can skip most files by their minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.prefix_sums import total_before
from logsift.session import materialize


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (n rows, one column per dimension).

    Undoes the curve's rotations from the top bit down, then reads the Gray code
    of the interleaved bits (J. Skilling, Programming the Hilbert curve, 2004).
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = axis >> bit & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    index = np.zeros(x.shape[1], np.int64)
    ones = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            ones ^= axis >> bit & 1
            index = index << 1 | ones
    return index


def value_ranges(rows: DataFrame, name: str, bits: int) -> Column:
    """Cell of each value of a column: ranges of values in their order, about equally full.

    A shard then spans few neighbouring values, so a reader that looks for one of them
    can skip the others' files.  Nulls are in the first cell.  Values are counted in all
    rows; only the least value of each cell comes to the driver.
    """
    counts = rows.select(F.col(name).alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    counts = materialize(rows.sparkSession, counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy(F.col("part").alias("of")).agg(F.sum("n").alias("sum")).select(  # one row per partition
        "of",
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"),
        F.sum("sum").over(Window.partitionBy(F.lit(0))).alias("all"),
    )
    inside = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("n").over(inside), F.lit(0)) + F.col("n") / 2
    cells = counts.join(F.broadcast(starts), F.col("part") == F.col("of")).select(
        "value", F.floor(middle * (1 << bits) / F.col("all")).cast("int").alias("cell")
    )
    least = cells.groupBy("cell").agg(F.min("value").alias("least")).collect()
    steps = [F.when(F.col(name) >= F.lit(r["least"]), r["cell"]).otherwise(0) for r in least]
    return F.greatest(F.lit(0), F.lit(0), *steps)


def text_grid(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", bits: int = 4) -> list[Column]:
    """Grid coordinates of a document: language, source, and length in steps of a power of two.

    Null languages and sources stand before all others; a null text has no length.
    """
    size = F.log2(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(16)) - 4
    cells = (value_ranges(docs, lang, bits), value_ranges(docs, source, bits), F.least(size, F.lit((1 << bits) - 1)))
    return [c.cast("int").alias(f"cell{i}") for i, c in enumerate(cells)]


def shard_by_curve(rows: DataFrame, dimensions: Sequence[Column], shards: int, spread: Column, bits: int = 4) -> DataFrame:
    """Adds ``curve`` (cell on the curve), ``shard`` and ``slot`` (place in the shard).

    Runs of the curve order are cut so that shard sizes differ by one row at most;
    a cell that holds most of the rows is cut like any other.  Within a cell rows
    follow ``spread``, a hash of their key.  Existing columns of these names are
    replaced.  Repeated rows each get a slot of their own, and rows with nulls are
    rows like any other; a null coordinate counts as zero.
    """
    kept = [c for c in rows.columns if c not in ("curve", "shard", "slot")]

    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(curve_index(cells.to_numpy(), bits))

    grid = F.struct(*[F.coalesce(d, F.lit(0)).alias(f"d{i}") for i, d in enumerate(dimensions)])
    placed = materialize(rows.sparkSession, rows.select(F.struct(*kept).alias("_row"), spread.alias("_key"), curve(grid).alias("curve")))
    # One row per cell of the grid, at most 2 ** (bits * dimensions).
    cells = placed.groupBy(F.col("curve").alias("_cell")).count()
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(
        "_cell",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_from"),
        F.sum("count").over(Window.partitionBy(F.lit(0))).alias("_all"),
    )
    rank, total = F.col("_from") + F.col("_rank"), F.col("_all")
    shard = F.expr(f"((_from + _rank) * {shards}) div _all")
    first = F.expr(f"(_shard * _all + {shards - 1}) div {shards}")
    return (
        total_before(placed, "curve", F.col("_key"), F.lit(1), "_rank")
        .join(F.broadcast(cells), F.col("curve") == F.col("_cell"))
        .withColumn("_shard", shard)
        .select("_row.*", "curve", F.col("_shard").cast("int").alias("shard"), (rank - first).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one Parquet file per shard, rows in curve order, so file statistics prune well."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
