"""The per-key request time gate over a stream of request records.

A request passes when nothing of its key passed yet, or when at least the
key's window (five minutes for wallet pages, two hours for contract and
analytics requests) has elapsed, by arrival time, since the last request of
that key that passed.  Suppressed repeats do not extend the window.

Every micro-batch is gated as a table, so a key repeated millions of times is
spread over tasks.  The passed requests of earlier micro-batches are the only
state: a request within the window of its key's last pass is left out, and the
rest starts afresh.  Passes are stored by day, and a micro-batch reads only the
days that can still hold one of its requests back.

A micro-batch that is written again after a restart reads the same earlier
passes and so writes the same rows; ``read_passed`` gives each of them once.
Of requests that land after later ones of their key have passed, those that
arrived before the end of that last pass's window are suppressed.

The gate over a whole table at once is ``tokenflow.plans.requests.ttl_gate``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenflow.plans.requests import gate_inputs, ttl_passes
from tokenflow.session import fresh_subdir, stored, use_utc
from tokenflow.sources.tables import read_table_stream
from tokenflow.sources.topics import RECORD_KEY

GATE_KEY = ["topic", "gate_key"]

PASSED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("gate_key", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _passed_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PASSED_SCHEMA).parquet(os.path.join(root, "passed"))


def outside_last_window(gated: DataFrame, passed: DataFrame) -> DataFrame:
    """The gated records that no earlier pass of their key holds back.

    Only the days of ``passed`` from the earliest window on are read.
    """
    since = gated.agg(F.min(F.expr("arrived_at - make_dt_interval(0, 0, 0, ttl_seconds)"))).first()[0]
    if since is None:
        return gated
    last = (
        passed.where(F.col("day") >= F.to_date(F.lit(since)))
        .groupBy(*GATE_KEY)
        .agg(F.max("arrived_at").alias("_last"))
    )
    elapsed = F.unix_micros("arrived_at") - F.unix_micros("_last")
    free = F.col("_last").isNull() | (elapsed >= F.col("ttl_seconds").cast("long") * 1_000_000)
    return gated.join(last, GATE_KEY, "left").where(free).drop("_last")


def gate_batch(root: str, gated: DataFrame, batch_id: int) -> None:
    """Append the records of one micro-batch that pass to ``<root>/passed``."""
    spark = gated.sparkSession
    if batch_id > 0:
        gated = stored(spark, gated, "gated-requests")
        earlier = _passed_table(spark, root).where(F.col("batch") < batch_id)
        gated = outside_last_window(gated, earlier)
    (
        ttl_passes(gated)
        .withColumn("day", F.to_date("arrived_at"))
        .withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("append")
        .partitionBy("day", "batch")
        .parquet(os.path.join(root, "passed"))
    )


def start_time_gate(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Gate the landed topic records as they arrive; passing record ids are
    appended to ``<root>/passed`` with the checkpoint in ``<root>/_checkpoint``.
    Returns the running query."""
    use_utc(spark)
    records = read_table_stream(spark, tables_dir, "topic_records", max_files_per_trigger)
    writer = (
        gate_inputs(records)
        .writeStream.foreachBatch(lambda gated, batch_id: gate_batch(root, gated, batch_id))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_passed(spark: SparkSession, root: str) -> DataFrame:
    """The records that have passed so far, each once."""
    return _passed_table(spark, root).select(*RECORD_KEY).distinct()


def ttl_gate(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream all landed request records through the gate and return those that passed."""
    root = root or fresh_subdir(spark, "time-gate")
    start_time_gate(spark, tables_dir, root).awaitTermination()
    return read_passed(spark, root)
