"""Keyed tables and the streaming ledger sink: replays, batch order and
restarts do not change the stored table."""

from __future__ import annotations

import functools
import os

from pyspark.sql import functions as F

from tests.compare import data_dir, spark_rows
from tokenflow.operators.ledger import KEY_COLUMNS, LEDGER_COLUMNS, RECORD_ORDER, ledger_table, with_ledger_key
from tokenflow.streaming import ledger_sink
from tokenflow.streaming.keyed_table import KeyedTable
from tokenflow.streaming.ledger_sink import ledger_upsert, read_ledger, start_ledger_stream


def records(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "transfer_events.parquet"))


def test_replayed_and_reordered_batches_give_the_same_table(spark, tmp_path):
    recs = with_ledger_key(records(spark).where(F.col("transaction_hash").isNotNull()
                                                & F.col("transaction_offset").isNotNull()
                                                & F.col("log_offset").isNotNull()))
    parts = [recs.where(F.pmod(F.xxhash64("event_id"), F.lit(3)) == i) for i in range(3)]
    forward = KeyedTable(spark, str(tmp_path / "forward"), KEY_COLUMNS, RECORD_ORDER, LEDGER_COLUMNS)
    backward = KeyedTable(spark, str(tmp_path / "backward"), KEY_COLUMNS, RECORD_ORDER, LEDGER_COLUMNS)
    for i, part in enumerate(parts):
        forward.merge_batch(part, i)
    forward.merge_batch(parts[1], 1)  # at-least-once: a batch delivered twice
    for i, part in reversed(list(enumerate(parts))):
        backward.merge_batch(part, i)
    want = spark_rows(ledger_table(records(spark)))
    assert spark_rows(forward.read()) == want
    assert spark_rows(backward.read()) == want
    compacted = forward.compact(str(tmp_path / "compacted"))
    assert spark_rows(compacted.read()) == want


def test_stream_with_restarts_equals_batch_ledger(spark, tmp_path):
    recs = records(spark)
    landed = tmp_path / "landed"
    root = str(tmp_path / "sink")
    cuts = recs.selectExpr("percentile_approx(event_timestamp, array(0.5)) AS q").first()["q"]
    for part in (recs.where(F.col("event_timestamp") <= cuts[0]), recs.where(F.col("event_timestamp") > cuts[0])):
        part.coalesce(1).write.mode("append").parquet(str(landed / "transfer_events.parquet"))
        # Each run is a new query resuming from the checkpoint.
        start_ledger_stream(spark, str(landed), root, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    start_ledger_stream(spark, str(landed), root).awaitTermination()
    assert spark_rows(read_ledger(spark, root)) == spark_rows(ledger_table(recs))
    rejected = spark.read.parquet(os.path.join(root, "dead_letter"))
    assert rejected.count() == recs.where(
        F.col("transaction_hash").isNull() | F.col("transaction_offset").isNull() | F.col("log_offset").isNull()
    ).count()


def test_one_batch_is_merged_once(spark, tmp_path):
    """The ledger of a single batch is read as it was written; several, or a folder that
    held rows before, are merged."""
    folder, root = data_dir("odd"), str(tmp_path / "kept")
    want = spark_rows(ledger_table(records(spark)))
    one = ledger_upsert(spark, folder)
    assert "Aggregate" not in one._jdf.queryExecution().executedPlan().toString()
    ledger_upsert(spark, folder, root=root)
    for ledger in (one, ledger_upsert(spark, folder, root=root), ledger_upsert(spark, folder, batches=2)):
        assert spark_rows(ledger) == want


def test_stream_of_one_micro_batch_is_merged_once(spark, tmp_path, monkeypatch):
    """The ledger of one micro-batch is read as it was written; several are merged."""
    want = spark_rows(ledger_table(records(spark)))
    one = ledger_sink.checkpointed_sink(spark, data_dir("odd"))
    assert "Aggregate" not in one._jdf.queryExecution().executedPlan().toString()
    for _ in range(2):  # every record lands twice, in two files
        records(spark).coalesce(1).write.mode("append").parquet(str(tmp_path / "transfer_events.parquet"))
    file_by_file = functools.partial(start_ledger_stream, max_files_per_trigger=1)
    monkeypatch.setattr(ledger_sink, "start_ledger_stream", file_by_file)
    for ledger in (one, ledger_sink.checkpointed_sink(spark, str(tmp_path))):
        assert spark_rows(ledger) == want
