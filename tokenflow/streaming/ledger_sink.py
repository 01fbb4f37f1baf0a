"""Landed transfer records streamed into the keyed ledger.

``readStream`` over the landed records, ``foreachBatch`` merging each
micro-batch into the ledger table and sending unkeyable records to a
dead-letter table, with a checkpoint folder so progress is committed only
after a batch is written and a restarted job resumes where it stopped.
Delivery is at least once; the ledger merge is idempotent, so a replayed batch
changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.operators.ledger import (
    KEY_COLUMNS,
    LEDGER_COLUMNS,
    RECORD_ORDER,
    keyed_records,
    rejected_records,
    with_ledger_key,
)
from tokenflow.session import fresh_subdir, use_utc
from tokenflow.sources.tables import read_table, read_table_stream
from tokenflow.streaming.keyed_table import KeyedTable


def ledger_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "ledger"), KEY_COLUMNS, RECORD_ORDER, LEDGER_COLUMNS)


def merge_ledger_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id) -> None:
    """Merge one batch of landed records: keyed ones into the ledger, the rest
    (with the missing part named) appended to the dead-letter table."""
    batch = batch.persist()
    try:
        ledger_store(spark, root).merge_batch(with_ledger_key(keyed_records(batch)), batch_id)
        rejects = rejected_records(batch)
        if not rejects.isEmpty():
            rejects.withColumn("batch", F.lit(str(batch_id))).write.mode("append").partitionBy(
                "batch"
            ).parquet(os.path.join(root, "dead_letter"))
    finally:
        batch.unpersist()


def start_ledger_stream(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming merge; returns the running query."""
    use_utc(spark)
    records = read_table_stream(spark, tables_dir, "transfer_events", max_files_per_trigger)
    writer = (
        records.writeStream.foreachBatch(lambda df, batch_id: merge_ledger_batch(spark, root, df, batch_id))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ledger(
    spark: SparkSession, root: str, tables_dir: str | None = None, one_batch: bool = False
) -> DataFrame:
    empty = None
    if tables_dir is not None:
        empty = with_ledger_key(read_table(spark, tables_dir, "transfer_events"))
    return ledger_store(spark, root).read(schema_of=empty, one_batch=one_batch)


def checkpointed_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream every landed transfer record into the ledger and return the
    ledger table: one row per transfer key, the latest record whole.

    If a new ledger took all records as its first micro-batch, it is merged already."""
    new = root is None
    root = root or fresh_subdir(spark, "ledger-sink")
    query = start_ledger_stream(spark, tables_dir, root)
    query.awaitTermination()
    last = query.lastProgress
    return read_ledger(spark, root, tables_dir, one_batch=new and last is not None and last["batchId"] == 0)


def ledger_upsert(
    spark: SparkSession, tables_dir: str, root: str | None = None, batches: int = 1
) -> DataFrame:
    """Merge all landed transfer records into an empty stored ledger as
    ``batches`` batches (split by a hash of the event id) and return it.

    A single batch in a folder of its own is the merged ledger already."""
    one_batch = root is None and batches == 1
    root = root or fresh_subdir(spark, "ledger-upsert")
    records = read_table(spark, tables_dir, "transfer_events")
    for i in range(batches):
        part = records if batches == 1 else records.where(
            F.pmod(F.xxhash64("event_id"), F.lit(batches)) == i
        )
        merge_ledger_batch(spark, root, part, i)
    return read_ledger(spark, root, tables_dir, one_batch)
