"""Wallet request de-duplication as a stream.

Each micro-batch of request topic records passes the wallet requests whose
key is neither in the durable request log nor passed by an earlier batch, one
per key (the earliest record).  What a batch passes is appended to a log of
its own under ``root``, keyed by batch id, so the next batches see it.

A batch that is replayed after a failure (its output written, its progress
not yet committed) decides exactly as the first time, since it reads the
passes of earlier batches only; its rows are appended again and readers take
distinct rows, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.plans.requests import REQUEST_KEY, unlogged_requests, wallet_requests
from tokenflow.session import use_utc
from tokenflow.sources.tables import read_table, read_table_stream
from tokenflow.streaming.keyed_table import read_if_written

PASSED_COLUMNS = ["topic", "partition", "offset", "address", "chain", "page"]


def _earlier_passes(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    passed = read_if_written(spark, os.path.join(root, "passed"))
    if passed is None:
        return None
    return passed.where(F.col("batch") < F.lit(int(batch_id))).select(
        *REQUEST_KEY, F.col("arrived_at").alias("created_at")
    )


def dedup_batch(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    batch: DataFrame,
    batch_id: int,
    max_age_seconds: int | None = None,
) -> None:
    """Pass one micro-batch's new wallet requests and log them."""
    log = read_table(spark, tables_dir, "request_log").select(*REQUEST_KEY, "created_at")
    earlier = _earlier_passes(spark, root, batch_id)
    if earlier is not None:
        log = log.unionByName(earlier)
    passed = unlogged_requests(wallet_requests(batch), log, max_age_seconds)
    passed.withColumn("batch", F.lit(int(batch_id)).cast("long")).write.mode("append").partitionBy(
        "batch"
    ).parquet(os.path.join(root, "passed"))


def start_request_dedup(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_age_seconds: int | None = None,
):
    """Stream the landed request topics through the de-duplication; returns
    the running query."""
    use_utc(spark)
    records = read_table_stream(spark, tables_dir, "topic_records", max_files_per_trigger)
    writer = records.writeStream.foreachBatch(
        lambda df, batch_id: dedup_batch(spark, tables_dir, root, df, batch_id, max_age_seconds)
    ).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_passed(spark: SparkSession, root: str) -> DataFrame:
    """Every request the stream passed, with the batch that passed it."""
    return spark.read.parquet(os.path.join(root, "passed")).select(*PASSED_COLUMNS, "batch").distinct()
