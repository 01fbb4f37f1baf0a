"""What tells one document from another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """A key of ``doc_id`` and ``text`` that also tells documents without an id, or with a shared one, apart.

    It is never null and has no null fields, so it joins like a plain value.  The
    least key of several is that of the least id; documents without one come last.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        F.coalesce(doc_id, F.lit(0).cast("long")).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )
