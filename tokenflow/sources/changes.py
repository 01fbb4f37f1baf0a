"""The ledger change feed: addresses of changed transfers.

Each change row carries the stored ledger document as JSON text in
``payload.after``.  Only its sender and recipient matter here; rows whose
``after`` is missing or unreadable (deletes, truncated documents) are logged by
count and skipped, and the operation kind is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.functions.columns import is_json_object, json_doc, json_value


def readable_changes(changes: DataFrame) -> DataFrame:
    """Change rows whose ``after`` document parses as a JSON object, with it parsed."""
    doc = json_doc(F.col("payload.after"))
    return changes.withColumn("doc", doc).where(
        F.coalesce(is_json_object(F.col("payload.after"), F.col("doc")), F.lit(False))
    )


def unreadable_changes(changes: DataFrame) -> DataFrame:
    """Change rows that are skipped (for the dead-letter log)."""
    doc = json_doc(F.col("payload.after"))
    return changes.where(
        ~F.coalesce(is_json_object(F.col("payload.after"), doc), F.lit(False))
    ).select("key", F.col("payload.op").alias("op"), F.col("payload.after").alias("after"))


def changed_addresses(changes: DataFrame) -> DataFrame:
    """Sender (role ``from``) then recipient (role ``to``) of every readable
    change, each only when present as a string; repeats are kept."""
    readable = readable_changes(changes)
    parties = F.array(
        F.struct(F.lit("from").alias("role"), json_value(F.col("doc"), "$.data.fromAddress", "string").alias("address")),
        F.struct(F.lit("to").alias("role"), json_value(F.col("doc"), "$.data.toAddress", "string").alias("address")),
    )
    return (
        readable.select(F.col("key").alias("change_key"), F.explode(parties).alias("p"))
        .select("change_key", "p.role", "p.address")
        .where(F.col("address").isNotNull())
    )
