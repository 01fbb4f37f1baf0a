"""The stored ledger rebuilt from its change feed, for use without its database.

Changes are streamed into a keyed table that keeps the newest change of every key,
deletes included, so they may arrive in any order and more than once.  The replica is
read from it: one row per key whose newest change is not a delete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.columns import is_json_object, json_doc, json_value
from tokenflow.session import fresh_subdir, use_utc
from tokenflow.sources.tables import read_table_stream
from tokenflow.streaming.job_tables import JobTables
from tokenflow.streaming.keyed_table import KeyedTable

# The newest change counts; among equally new ones a delete, else the greatest document.
CHANGE_ORDER = ["ts_ms", "deleted", "after"]

# Replica column -> (field of the stored document, JSON type).
FIELDS = {
    "transaction_hash": ("transactionHash", "string"),
    "transaction_offset": ("transactionOffset", "bigint"),
    "log_offset": ("logOffset", "bigint"),
    "transaction_time": ("transactionTime['$date']", "bigint"),
    "from_address": ("fromAddress", "string"),
    "to_address": ("toAddress", "string"),
    "contract_address": ("assetContractAddress", "string"),
    "token_id": ("tokenId", "string"),
}


def replica_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark, os.path.join(root, "changes"), ["change_key"], CHANGE_ORDER, ["change_key", *CHANGE_ORDER]
    )


def merge_changes(spark: SparkSession, root: str, changes: DataFrame, batch_id) -> None:
    """Merge one batch of changes; those that are neither a delete nor carry a
    readable document are quarantined."""
    after = F.col("payload.after")
    deleted = F.coalesce(F.col("payload.op") == "d", F.lit(False))
    readable = F.coalesce(is_json_object(after, json_doc(after)), F.lit(False))
    rows = changes.select(
        F.col("key").alias("change_key"),
        F.col("payload.ts_ms").alias("ts_ms"),
        deleted.alias("deleted"),
        F.when(~deleted, after).alias("after"),
        (deleted | readable).alias("usable"),
    )
    replica_store(spark, root).merge_batch(rows.where("usable"), batch_id)
    JobTables(spark, root).dead_letters(
        "ledger_replica",
        rows.where(~F.col("usable")),
        ["change_key", "ts_ms", "after"],
        F.lit("no readable document"),
        F.col("after"),
    )


def start_replica_stream(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start merging the change feed; a restarted stream goes on after its last commit."""
    use_utc(spark)
    changes = read_table_stream(spark, tables_dir, "ledger_changes", max_files_per_trigger)
    writer = changes.writeStream.foreachBatch(
        lambda batch, batch_id: merge_changes(spark, root, batch, batch_id)
    ).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_replica(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger's current rows."""
    empty = spark.createDataFrame([], "change_key string, ts_ms long, deleted boolean, after string")
    newest = replica_store(spark, root).read(schema_of=empty).where(~F.col("deleted"))
    doc = newest.withColumn("doc", json_doc(F.col("after")))
    values = {name: json_value(F.col("doc"), f"$.data.{field}", kind) for name, (field, kind) in FIELDS.items()}
    values["transaction_time"] = F.timestamp_millis(values["transaction_time"])
    return doc.select(
        "change_key",
        *(value.alias(name) for name, value in values.items()),
        F.timestamp_millis("ts_ms").alias("changed_at"),
    )


def ledger_replica(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the whole change feed into the replica and return it."""
    root = root or fresh_subdir(spark, "ledger-replica")
    start_replica_stream(spark, tables_dir, root).awaitTermination()
    return read_replica(spark, root)
