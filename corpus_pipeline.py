"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the documents that the step
before it kept and returns those it keeps, with the same columns; the last returns
the packed sequences.  ``run`` writes every step's result as Parquet to the shared
checkpoint folder and reads it back, so a lost executor never repeats earlier steps.

Columns are renamed while a step runs, so extra columns of any name pass through.
Documents are told apart by doc_id; rows without one are never dropped as copies
of others except when their text is exactly equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import exact_dedup, language, mixing, packing, simhash
from logsift.llm.queries import language_model, tokenizer_path
from logsift.session import scratch_dir
from logsift.sources.tables import read_table


def _renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Documents under neutral column names, and the neutral name of each column."""
    names = {name: f"in_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _restored(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*[F.col(inner).alias(name) for name, inner in names.items()])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in which one language speaks for over a third of the words.

    Null texts, texts without a letter and jumbles of many languages go.
    """
    found = language.language_of(F.col("text"), language_model(docs))
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] > 1 / 3))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts, also where ids repeat or are null."""
    rows, names = _renamed(docs)
    kept = exact_dedup.mark_copies(rows, names["doc_id"], names["text"]).where("kept")
    return _restored(kept.dropDuplicates(["text_sha256"]), names)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group."""
    rows, names = _renamed(docs)
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), words=3, distance=2)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped")).distinct()
    return _restored(rows.join(dropped, F.col(names["doc_id"]) == F.col("dropped"), "left_anti"), names)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document and puts them in the order of the source mix.

    Documents without a source are a source of their own; a null text counts as one byte.
    """
    rows, names = _renamed(docs)
    key = F.xxhash64(names["doc_id"])
    slots = mixing.mix_sources(
        rows.select(F.col(names["doc_id"]).alias("id"), F.col(names["source"]).alias("source"), F.octet_length(names["text"]).alias("bytes")),
        "source",
        F.col("bytes"),
        F.xxhash64("id"),
    )
    placed = rows.join(slots.groupBy("id").agg(F.min("slot").alias("slot")), F.col(names["doc_id"]).eqNullSafe(F.col("id")))
    return _restored(placed.repartitionByRange("slot", key).sortWithinPartitions("slot", key), names)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' token ids into training sequences of 1024 tokens.

    ``read_order`` says when to read a sequence so that the source mix holds: the place
    that the document at its start has in the mixed files.  It is null if ``docs`` does
    not come from files.
    """
    packed = packing.pack_sequences(docs, tokenizer_path(), capacity=1024, end_id=2)
    if not docs.inputFiles():
        return packed.withColumn("read_order", F.lit(None).cast("long"))
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    place = F.shiftleft(F.coalesce(file, F.lit(0)), 40) + F.col("_metadata.row_index")
    places = docs.select(F.col("doc_id").alias("id"), place.alias("place")).groupBy("id").agg(F.min("place").alias("place"))
    order = (
        packed.where("offset = 0")
        .join(places, F.col("doc_id").eqNullSafe(F.col("id")))
        .select(F.col("sequence_id").alias("of"), F.col("place").alias("read_order"))
    )
    return packed.join(order, F.col("sequence_id") == F.col("of")).drop("of")


STAGES = [
    ("language", known_language),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
