"""Whole jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.llm import decontaminate, licenses, packing, pseudonyms, quality, toxicity, vector_search
from tokenflow.llm.labels import is_held_out
from tokenflow.llm.merge_automaton import text_codec
from tokenflow.llm.near_duplicates import near_duplicates
from tokenflow.llm.token_counts import token_counter
from tokenflow.sources.tables import table_path

GOOD_SCORE = 0.3
TOXIC_SCORE = 0.5


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good text, learned from the quality labels."""
    documents = read(spark, tables_dir, "documents")
    model = quality.fit_quality(documents, read(spark, tables_dir, "labels"))
    return documents.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(documents, model)("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the toxicity labels."""
    documents = read(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(documents, read(spark, tables_dir, "labels"))
    return documents.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity.toxicity_score(documents, model)("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vectors with the highest inner product for every twentieth vector."""
    vectors = read(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long"), vector_search.whole_components(F.col("embedding")).alias("vector")
    )
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that lie in ten-word passages of benchmark items, and the items."""
    leaks = decontaminate.find_leaks(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    )
    hit = F.aggregate(
        F.zip_with("starts", "stops", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n
    )
    return leaks.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    count = token_counter(spark, model_path)
    return (
        read(spark, tables_dir, "documents")
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            count("text").alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > 4096)
    )


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again: the number of ids and digests of ids and text."""
    encode, decode = text_codec(spark, vocabulary_path)
    encoded = read(spark, tables_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as possible, with a checksum of each piece's ids."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_path, "rb") as file:
        packed = packing.pack_documents(read(spark, tables_dir, "documents"), file.read())
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links to other documents."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known licence sentences of every document and the licences they amount to."""
    return (
        read(spark, tables_dir, "documents")
        .select("doc_id", F.coalesce(licenses.sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("ids"))
        .select("doc_id", F.col("ids").alias("sentence_ids"), licenses.licences(F.col("ids")).alias("licenses"))
    )


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms.

    With the same secret ``key``, equal values get equal pseudonyms in every run; whoever
    has it can undo them.  Without one, a random key is used for this run only.
    """
    key = key or pseudonyms.random_key()
    return (
        read(spark, tables_dir, "documents")
        .withColumn("new", pseudonyms.pseudonymize(F.col("text"), key))
        .select("doc_id", F.col("new").alias("text"), (~F.col("text").eqNullSafe(F.col("new"))).alias("changed"))
    )
