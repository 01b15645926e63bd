"""The corpus jobs as functions of ``(spark, folder)`` over whole tables.

``folder`` holds the tables documents, labels and embeddings.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logsift.llm import (
    exact_dedup,
    hilbert,
    inner_products,
    language,
    license_scan,
    mixing,
    packing,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
)
from logsift.llm.folds import held_out, learning_sample
from logsift.sources.tables import read_table

TOKENIZER, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Texts of more tokens than this do not fit the training window.
WINDOW = 4096
SHARDS = 40
#: Most documents that the toxicity and the language model learn from.
LABELLED, LABELLED_LANG = 20_000, 4_000


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def source_mix(spark: SparkSession, folder: str, block: int = 8192) -> DataFrame:
    """Every document's slot in a stream that holds the sources' target shares throughout, to a block of bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.octet_length("text").alias("bytes"))
    return mixing.mix_sources(docs, "source", F.col("bytes"), F.xxhash64("doc_id"), block=block)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, distance=2)


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, with shards cut along a Hilbert curve."""
    table = read_table(spark, folder, "documents")
    docs = table.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.struct(*hilbert.text_grid(table)).alias("cells"),
    )
    cells = [F.col("cells")[name] for name in docs.schema["cells"].dataType.names]
    return hilbert.shard_by_curve(docs, cells, SHARDS, F.xxhash64("doc_id")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal document that stays and the size of its group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).drop("text")


@F.arrow_udf(LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each array of token ids as little-endian 32-bit numbers."""
    flat, stops = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())
    return pa.array([zlib.crc32(part) for part in np.split(flat, stops)[:-1]], pa.int64())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens, with its ids' checksum."""
    packed = packing.pack_sequences(read_table(spark, folder, "documents"), tokenizer_path(), capacity=1024, end_id=2)
    return packed.select(
        "doc_id", "piece", "start", "length", ids_checksum("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, components in 64ths."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    vector = inner_products.quantised(F.col("embedding"), 64)
    return inner_products.top_inner_products(vectors, "vec_id", vector, F.col("vec_id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(learning_sample(docs, read_table(spark, folder, "labels"), "toxic", LABELLED))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity("text", model).alias("score")).select(
        "*", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or grants, with their places."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", F.size("licenses").cast("long").alias("found"), "licenses"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: how many of each surface pattern, and the places of all."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    surface = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(F.encode(places(surface), "UTF-8"), 256).alias("base_sha256"),
        places("secrets").alias("spans"),
    )


def language_model(docs: DataFrame) -> language.Model:
    """Word-level language model of labelled documents outside the held-out quarter."""
    return language.train(learning_sample(docs.select("doc_id", "text"), docs.select("doc_id", "lang"), "lang", LABELLED_LANG))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.language_of(F.col("text"), language_model(docs))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for the training window."""
    docs = read_table(spark, folder, "documents")
    tokens = token_counts.token_count("text", os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > WINDOW
    )


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every usable vector, its error, and that of all vectors with its label."""
    vectors = read_table(spark, folder, "embeddings")
    coded, books = vector_codes.compress(vectors, "vec_id", "embedding", "label", factor=256, parts=16, entries=64, rounds=2)
    numbers = ",".join(map(str, books.ravel()))
    return vector_codes.with_group_error(coded, "label").select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256"),
    )
