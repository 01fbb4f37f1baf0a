"""Choosing the labelled documents that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_DOCUMENTS = 20_000


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_documents(
    documents: DataFrame, labels: DataFrame, label: str, limit: int = MAX_TRAINING_DOCUMENTS
) -> DataFrame:
    """``text, label`` of at most ``limit`` labelled documents outside the held-out fifth.

    The documents are taken in the order of a hash of their id, so the choice
    is even over the table and the same in every run.  Null labels are left
    out; a document labelled twice takes its greater label.  The chosen ids are
    a table of at most ``limit`` rows, small enough to broadcast.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
