"""Topic records published in batches that can be repeated.

Each publication writes a folder of its own and then enters it in a log:

    <root>/records/attempt=<id>/topic=<topic>/...    one folder for each attempt
    <root>/log                                       rows of ``batch, attempt, logged_at``

Readers take only folders in the log, one for each batch.  So a batch that was
published before is not published again, an attempt that failed on the way is never
read, and of two attempts at the same time the one logged first counts.  Nothing is
overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.operators.envelopes import write_topics
from tokenflow.streaming.keyed_table import read_if_written

RECORD = "key string, value string, attempt string, topic string"


class TopicLog:
    """The published topic records under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _attempts(self) -> DataFrame | None:
        """The attempt that counts for each batch, or None if nothing was published."""
        log = read_if_written(self.spark, os.path.join(self.root, "log"))
        if log is None:
            return None
        return log.groupBy("batch").agg(F.min(F.struct("logged_at", "attempt")).alias("first")).select(
            "batch", "first.attempt"
        )

    def holds(self, batch: str) -> bool:
        attempts = self._attempts()
        return attempts is not None and not attempts.where(F.col("batch") == batch).isEmpty()

    def publish(self, records: DataFrame, batch: str) -> None:
        """Publish ``topic, key, value`` records as ``batch``, unless it was published before."""
        if self.holds(batch):
            return
        attempt = uuid.uuid4().hex
        write_topics(records, os.path.join(self.root, "records", f"attempt={attempt}"))
        entry = self.spark.range(1).select(
            F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("logged_at")
        )
        entry.write.mode("append").parquet(os.path.join(self.root, "log"))

    def read(self, batch: str | None = None) -> DataFrame:
        """The published ``topic, key, value`` records, of one batch or of all."""
        attempts = self._attempts()
        if attempts is None:
            return self.spark.createDataFrame([], RECORD).select("topic", "key", "value")
        if batch is not None:
            attempts = attempts.where(F.col("batch") == batch)
        records = self.spark.read.schema(RECORD).json(os.path.join(self.root, "records"))
        return records.join(attempts, "attempt", "left_semi").select("topic", "key", "value")
