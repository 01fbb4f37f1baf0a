"""Ledger changes streamed into recomputed wallet statistics.

Each micro-batch of the change feed names the wallets whose transfers changed;
those wallets (and only those) are recomputed from their full history, so late
transfers count, and the results replace the stored statistics by wallet.
Wallets that fail go to a dead-letter table, and a removal mark takes the place of
statistics they had before.  An empty batch writes nothing.  Of several results
for a wallet the one computed last counts, so a batch that is run again after a
failure, perhaps over newer records, replaces what its first run stored.
The checkpoint folder commits progress only after a batch is stored.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.columns import instant
from tokenflow.functions.constants import DEFAULT_AS_OF, ZERO_ADDRESS
from tokenflow.operators import holdings as H
from tokenflow.operators.envelopes import header, publish_records
from tokenflow.operators.ledger import KEY_COLUMNS, latest_ledger
from tokenflow.schemas import WALLET_STATS
from tokenflow.session import fresh_subdir, use_utc
from tokenflow.sources.changes import changed_addresses
from tokenflow.sources.tables import read_table, read_table_stream
from tokenflow.streaming.keyed_table import KeyedTable

STATS_ORDER = ["computed_seq"]
STORED_STATS_COLUMNS = H.STATS_COLUMNS + ["computed_seq", "removed"]


def next_sequence() -> int:
    """A number that rises with every computation: microseconds of the clock."""
    return time.time_ns() // 1000


def stats_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "wallet_stats"), ["address"], STATS_ORDER, STORED_STATS_COLUMNS)


def records_of_wallets(records: DataFrame, wallets: DataFrame) -> DataFrame:
    """Landed records of every transfer key that some record of it links to
    one of ``wallets`` (as sender or recipient).

    Deduplicating only these keys gives the same ledger rows for those
    wallets as deduplicating the whole table, since a key's latest record can
    only involve a wallet if some record of the key does.  The wallet set of
    one micro-batch is small next to the records, so the filter is a
    semi-join Spark can broadcast once it has measured the set, and the
    per-batch shuffle is limited to the affected keys.
    """
    w = wallets.select(F.col("address").alias("_w")).distinct()
    parties = records.select(*KEY_COLUMNS, F.explode(F.array("from_address", "to_address")).alias("_a"))
    keys = parties.join(w, parties["_a"] == w["_w"], "left_semi").select(*KEY_COLUMNS).distinct()
    return records.join(keys, KEY_COLUMNS, "left_semi")


def summary_for(records: DataFrame, contracts: DataFrame, wallets: DataFrame, as_of) -> DataFrame:
    """Statistics (with reject reasons) of the given wallets only, from the
    landed transfer records.

    Only the transfer keys touching the wallets are deduplicated, and the
    wallets are applied again as a semi-join right after the wallet rows are
    formed, so only their histories are windowed.
    """
    ledger = latest_ledger(records_of_wallets(records, wallets), H.HOLDING_FIELDS)
    enriched = H.enrich_standard(ledger, H.contract_standards(contracts))
    rows = H.wallet_rows(enriched).join(wallets.select("address").distinct(), "address", "left_semi")
    return H.wallet_summary(rows, instant(as_of))


def wallets_of_changes(changes: DataFrame, contracts: DataFrame) -> DataFrame:
    addresses = changed_addresses(changes).select("address").where(F.col("address") != F.lit(ZERO_ADDRESS))
    known = contracts.select(F.col("address").alias("_c")).distinct()
    return addresses.distinct().join(known, F.col("address") == F.col("_c"), "left_anti")


def recompute_batch(
    spark: SparkSession, tables_dir: str, root: str, changes: DataFrame, batch_id: int, as_of
) -> None:
    contracts = read_table(spark, tables_dir, "contracts")
    wallets = wallets_of_changes(changes, contracts).persist()
    try:
        if wallets.isEmpty():
            return
        records = read_table(spark, tables_dir, "transfer_events")
        summary = summary_for(records, contracts, wallets, as_of).persist()
        stats = H.wallet_stats(summary).withColumn("removed", F.lit(False))
        gone = wallets.join(stats, "address", "left_anti").select("address", F.lit(True).alias("removed"))
        stored = stats.unionByName(gone, allowMissingColumns=True)
        stats_store(spark, root).merge_batch(
            stored.withColumn("computed_seq", F.lit(next_sequence())), batch_id
        )
        rejects = H.wallet_rejects(summary)
        if not rejects.isEmpty():
            rejects.withColumn("batch", F.lit(str(batch_id))).write.mode("append").partitionBy(
                "batch"
            ).parquet(os.path.join(root, "dead_letter"))
        summary.unpersist()
    finally:
        wallets.unpersist()


def start_stats_stream(
    spark: SparkSession, tables_dir: str, root: str, as_of=DEFAULT_AS_OF, available_now: bool = True
):
    use_utc(spark)
    changes = read_table_stream(spark, tables_dir, "ledger_changes")
    writer = changes.writeStream.foreachBatch(
        lambda df, batch_id: recompute_batch(spark, tables_dir, root, df, batch_id, as_of)
    ).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    empty = spark.createDataFrame([], WALLET_STATS).withColumns(
        {"computed_seq": F.lit(0).cast("long"), "removed": F.lit(False)}
    )
    return stats_store(spark, root).read(schema_of=empty).where(~F.col("removed")).select(*H.STATS_COLUMNS)


def incremental_wallet_stats(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Stream the change feed, recompute every changed wallet from its full
    history and return the stored statistics table."""
    root = root or fresh_subdir(spark, "wallet-stats")
    query = start_stats_stream(spark, tables_dir, root, as_of)
    query.awaitTermination()
    return read_stats(spark, root)


# -- statistics events ---------------------------------------------------------


def stats_events(stats: DataFrame, now) -> DataFrame:
    """Statistics rows as ``analytics_address_result`` topic records."""
    data = F.struct(
        F.col("address").alias("address"),
        F.col("hold_time_avg").alias("holdTimeAvg"),
        F.col("hold_time_max").alias("holdTimeMax"),
        F.col("hold_time_min").alias("holdTimeMin"),
        F.col("mints").alias("mints"),
        F.col("transactions").alias("transactions"),
        F.col("tokens").alias("tokens"),
        F.col("asset_contracts").alias("assetContracts"),
        F.col("asset_contract_count").alias("assetContractCount"),
    )
    h = header(
        "wallet_stats",
        F.col("address"),
        F.lit(None).cast("string"),
        F.lit(None),
        F.lit(None).cast("string"),
        F.lit(None).cast("string"),
        F.col("address"),
        instant(now),
    )
    return publish_records(stats, F.lit("analytics_address_result"), F.col("address"), h, data)


_EVENT_DATA = (
    "struct<address: string, holdTimeAvg: double, holdTimeMax: int, holdTimeMin: int, mints: int, "
    "transactions: int, tokens: int, assetContracts: array<string>, assetContractCount: int>"
)


def decode_stats_events(events: DataFrame) -> DataFrame:
    """Statistics rows from published events; undecodable events are skipped."""
    doc = F.try_parse_json(F.col("value"))
    data = F.try_variant_get(doc, "$.data", _EVENT_DATA)
    return events.select(F.col("offset") if "offset" in events.columns else F.lit(0).alias("offset"), data.alias("d")).where(
        F.col("d.address").isNotNull()
    ).select(
        F.col("d.address").alias("address"),
        F.col("d.holdTimeAvg").alias("hold_time_avg"),
        F.col("d.holdTimeMax").alias("hold_time_max"),
        F.col("d.holdTimeMin").alias("hold_time_min"),
        F.col("d.mints").alias("mints"),
        F.col("d.transactions").alias("transactions"),
        F.col("d.tokens").alias("tokens"),
        F.col("d.assetContracts").alias("asset_contracts"),
        F.col("d.assetContractCount").alias("asset_contract_count"),
        F.col("offset").cast("long").alias("computed_seq"),
        F.lit(False).alias("removed"),
    )


def store_stats_events(spark: SparkSession, root: str, events: DataFrame, batch_id) -> int:
    """Upsert decodable statistics events by wallet; writes nothing for an
    empty batch.  Returns the number of stored rows."""
    rows = decode_stats_events(events).persist()
    try:
        n = rows.count()
        if n:
            stats_store(spark, root).merge_batch(rows, batch_id)
        return n
    finally:
        rows.unpersist()


def stats_upsert(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Statistics of the wallets touched by ledger changes, published as events
    and stored from those events by wallet; returns the stored table."""
    root = root or fresh_subdir(spark, "stats-upsert")
    contracts = read_table(spark, tables_dir, "contracts")
    wallets = wallets_of_changes(read_table(spark, tables_dir, "ledger_changes"), contracts)
    records = read_table(spark, tables_dir, "transfer_events")
    stats = H.wallet_stats(summary_for(records, contracts, wallets, as_of))
    # Offsets rise with every publication, so a later event of a wallet wins.
    events = stats_events(stats, as_of).withColumn("offset", F.lit(next_sequence()))
    store_stats_events(spark, root, events, 0)
    return read_stats(spark, root)
