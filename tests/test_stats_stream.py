"""Change-driven wallet statistics: streaming across batches and restarts
gives the batch statistics of the changed wallets; a late transfer counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import data_dir, spark_rows
from tokenflow.plans.holdings import wallet_stats
from tokenflow.plans.ledger import changed_wallet_set
from tokenflow.sources.tables import Tables
from tokenflow.streaming.wallet_stats_stream import read_stats, start_stats_stream


def land(spark, source_dir, target_dir, names):
    for name in names:
        spark.read.parquet(os.path.join(source_dir, f"{name}.parquet")).write.parquet(
            os.path.join(target_dir, f"{name}.parquet")
        )


def test_stream_equals_batch_across_restarts(spark, tmp_path):
    source = data_dir("sf0.001")
    tables = str(tmp_path / "tables")
    land(spark, source, tables, ["transfer_events", "contracts"])
    changes = spark.read.parquet(os.path.join(source, "ledger_changes.parquet"))
    changes_dir = str(tmp_path / "tables" / "ledger_changes.parquet")
    root = str(tmp_path / "stats")
    halves = changes.randomSplit([0.5, 0.5], seed=11)
    for half in halves:
        half.coalesce(1).write.mode("append").parquet(changes_dir)
        # A new query each time, resuming from the checkpoint.
        start_stats_stream(spark, tables, root).awaitTermination()
    start_stats_stream(spark, tables, root).awaitTermination()  # nothing new: no change

    changed = changed_wallet_set(Tables(spark, tables))
    want = wallet_stats(spark, tables).join(changed, "address", "left_semi")
    assert spark_rows(read_stats(spark, root)) == spark_rows(want)


def test_late_transfer_is_counted(spark, tmp_path):
    source = data_dir("sf0.001")
    tables = tmp_path / "tables"
    land(spark, source, str(tables), ["contracts", "ledger_changes"])
    records = spark.read.parquet(os.path.join(source, "transfer_events.parquet"))
    # The busiest recipient among wallets that get statistics.
    wallet = (
        records.where(F.col("transaction_time").isNotNull())
        .join(wallet_stats(spark, source).select(F.col("address").alias("to_address")), "to_address", "left_semi")
        .groupBy("to_address").count().orderBy(F.desc("count"), "to_address").first()["to_address"]
    )
    # The wallet's earliest receipt arrives late: the first run does not see it.
    late = records.where(F.col("to_address") == wallet).orderBy("transaction_time", "event_id").limit(1)
    on_time = records.join(late.select("event_id"), "event_id", "left_anti")
    events_dir = str(tables / "transfer_events.parquet")
    on_time.write.parquet(events_dir)
    root = str(tmp_path / "stats")
    start_stats_stream(spark, str(tables), root).awaitTermination()
    before = {r["address"]: r for r in read_stats(spark, root).collect()}

    late.write.mode("append").parquet(events_dir)
    more = spark.read.parquet(os.path.join(source, "ledger_changes.parquet")).limit(1)
    # A new change naming the wallet triggers its recomputation.
    more.withColumn(
        "payload",
        F.struct(
            F.to_json(F.struct(F.struct(F.lit(wallet).alias("toAddress")).alias("data"))).alias("after"),
            F.lit("c").alias("op"),
            F.lit(0).cast("long").alias("ts_ms"),
        ),
    ).write.mode("append").parquet(str(tables / "ledger_changes.parquet"))
    start_stats_stream(spark, str(tables), root).awaitTermination()
    after = {r["address"]: r for r in read_stats(spark, root).collect()}
    want = {r["address"]: r for r in wallet_stats(spark, str(tables)).where(F.col("address") == wallet).collect()}
    assert wallet in want
    assert after[wallet] == want[wallet]
    assert before.get(wallet) != after[wallet]
