"""The split of documents into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column) -> Column:
    """One in four documents, by the CRC-32 of the id as text; never null."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def learning_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of up to ``most`` labelled documents outside the held-out rows.

    Takes the labels with the smallest hashes of their ids, so the sample is even
    and the same on each run.  Its ids are broadcast: ``most`` bounds them.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    chosen = known.select(F.col("doc_id").alias("_id"), F.col(label).alias("label")).orderBy(F.xxhash64("_id"), "_id").limit(most)
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(
        F.coalesce("text", F.lit("")).alias("text"), "label"
    )
