"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last one returns the packing.  Between stages the
documents are written as Parquet and read again, so a stage starts from stored
rows and not from the work of all stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.llm import decontaminate, packing, pseudonyms, quality
from tokenflow.llm.jobs import GOOD_SCORE, read
from tokenflow.llm.keys import document_key
from tokenflow.llm.near_duplicates import one_of_each_class
from tokenflow.session import fresh_subdir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(docs, model)("text") >= GOOD_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every class of near-duplicates."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten words in a row of a benchmark item, or a whole item of six to nine.

    Items of fewer words are too common in ordinary text to prove a leak.
    """
    leaks = decontaminate.find_leaks(docs, read(spark, sf_dir, "benchmark"), least_words=decontaminate.GRAM + 1)
    leaked = leaks.where(F.size("starts") > 0).select(document_key().alias("_key"))
    return docs.withColumn("_key", document_key()).join(leaked, "_key", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal numbers, dates and addresses.

    The secret key is the setting ``tokenflow.pseudonym.key``; without it a random one serves this run.
    """
    key = spark.conf.get("tokenflow.pseudonym.key", None) or pseudonyms.random_key()
    text = pseudonyms.pseudonymize(F.col("text"), key)
    return docs.withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return packing.pack_documents(docs, ranks.read())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's stored rows."""
    docs = read(spark, sf_dir, "documents")
    folder = fresh_subdir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
