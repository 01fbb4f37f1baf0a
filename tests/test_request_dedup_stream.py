"""Streaming wallet request de-duplication equals the batch job, across
micro-batches, restarts and a replayed batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import data_dir, spark_rows
from tokenflow.plans.requests import request_dedup
from tokenflow.streaming.request_dedup_stream import dedup_batch, read_passed, start_request_dedup


def test_stream_equals_batch(spark, tmp_path):
    source = data_dir("sf0.001")
    tables = str(tmp_path / "tables")
    spark.read.parquet(os.path.join(source, "request_log.parquet")).write.parquet(
        os.path.join(tables, "request_log.parquet")
    )
    records = spark.read.parquet(os.path.join(source, "topic_records.parquet"))
    cuts = records.selectExpr("percentile_approx(arrived_at, array(0.33, 0.66)) AS q").first()["q"]
    parts = [
        records.where(F.col("arrived_at") <= cuts[0]),
        records.where((F.col("arrived_at") > cuts[0]) & (F.col("arrived_at") <= cuts[1])),
        records.where(F.col("arrived_at") > cuts[1]),
    ]
    root = str(tmp_path / "dedup")
    landed = os.path.join(tables, "topic_records.parquet")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landed)
        # Each run is a new query resuming from the checkpoint.
        start_request_dedup(spark, tables, root, max_files_per_trigger=1).awaitTermination()
    # A batch delivered again (its progress lost) changes nothing.
    dedup_batch(spark, tables, root, parts[1], 1)

    got = read_passed(spark, root).drop("batch")
    assert got.count() == got.select("address", "chain", "page", "topic").count()
    assert spark_rows(got) == spark_rows(request_dedup(spark, tables))
