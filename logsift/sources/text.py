"""Raw text log ingestion.

``read_logs`` reads plain or gzip-compressed text files (detected by the
``.gz`` extension) as one ``value STRING`` column.  Lines end at ``\\n``
only, so a carriage return written by a Windows-style server stays part of
the line exactly as delivered.  Gzip files cannot be split, so each is read
by one task; plain files are split into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_logs(spark: SparkSession, paths: str | Sequence[str], with_path: bool = False) -> DataFrame:
    """One row per line of the given files, folders or globs."""
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.option("lineSep", "\n").text(list(paths))
    if with_path:
        df = df.withColumns(
            {
                "file_path": F.col("_metadata.file_path"),
                "block_start": F.col("_metadata.file_block_start"),
            }
        )
    return df


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Adds ``line_no``, the 1-based position of each line in its file.

    Requires ``read_logs(..., with_path=True)``.  Rows of one file block are
    read in order within one task, so the position inside the block comes
    from the row id, and the blocks of a file are offset by the line counts
    of the blocks before them (a small per-block table).
    """
    tagged = lines.withColumn("_row_id", F.monotonically_increasing_id())
    blocks = tagged.groupBy("file_path", "block_start").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_block_lines")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_block_lines").over(before), F.lit(0)))
    return (
        tagged.join(offsets.drop("_block_lines"), ["file_path", "block_start"])
        .withColumn("line_no", F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1)
        .drop("_row_id", "_first_id", "_offset")
    )
