"""Ledger jobs: record validation, keyed tables, change-driven wallet sets and
contract discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.columns import instant
from tokenflow.functions.constants import ZERO_ADDRESS
from tokenflow.operators import ledger as L
from tokenflow.operators.merge import latest_per_key
from tokenflow.sources.changes import changed_addresses
from tokenflow.sources.tables import Tables

# Default start of the "changed contracts" window of ``contract_change_wallets``.
DEFAULT_SINCE = "2024-01-01 00:00:00"


def ledger_record_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed transfer record with its ledger key or what is missing."""
    return L.validate_records(Tables(spark, tables_dir).transfer_events)


def cdc_transfer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender and recipient of every readable ledger change."""
    return changed_addresses(Tables(spark, tables_dir).ledger_changes)


def changed_wallet_set(tables: Tables) -> DataFrame:
    """Distinct changed addresses that are neither the zero address nor a
    known contract (exact text)."""
    addresses = (
        changed_addresses(tables.ledger_changes)
        .select("address")
        .where(F.col("address") != F.lit(ZERO_ADDRESS))
        .distinct()
    )
    contracts = tables.contracts.select(F.col("address").alias("_c")).distinct()
    return addresses.join(contracts, F.col("address") == F.col("_c"), "left_anti")


def changed_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics requests for the wallets touched by ledger changes."""
    return changed_wallet_set(Tables(spark, tables_dir))


def contract_change_wallets(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Wallets whose statistics must be recomputed because a contract record
    they touch was sourced at or after ``since``."""
    t = Tables(spark, tables_dir)
    changed = (
        t.contracts.where(F.col("sourced") >= instant(since)).select(F.col("address").alias("_c")).distinct()
    )
    return wallets_of_contracts(t.transfer_events, changed.select(F.col("_c").alias("address")))


def wallets_of_contracts(records: DataFrame, contracts: DataFrame) -> DataFrame:
    """Wallets that sent or received tokens of ``contracts``.

    Only transfer keys with some record of these contracts are deduplicated: the
    latest record of any other key cannot name one of them.
    """
    wanted = contracts.select(F.col("address").alias("contract_address"))
    keys = records.join(wanted, "contract_address", "left_semi").select(*L.KEY_COLUMNS).distinct()
    ledger = L.latest_ledger(
        records.join(keys, L.KEY_COLUMNS, "left_semi"), ["from_address", "to_address", "contract_address"]
    )
    touched = ledger.join(wanted, "contract_address", "left_semi")
    wallets = touched.select(F.explode(F.array("from_address", "to_address")).alias("address"))
    return wallets.where(
        F.col("address").isNotNull() & (F.col("address") != F.lit(ZERO_ADDRESS))
    ).distinct()


def unknown_contract_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata requests (without marketplace sync) for contracts seen in
    transfers but absent from the contract table."""
    t = Tables(spark, tables_dir)
    seen = t.transfer_events.select("contract_address").where(F.col("contract_address").isNotNull()).distinct()
    known = t.contracts.select(F.col("address").alias("_c")).distinct()
    return seen.join(known, F.col("contract_address") == F.col("_c"), "left_anti").select(
        F.col("contract_address").alias("address"),
        F.lit(1).alias("attempt"),
        F.lit(False).alias("start_sync"),
    )


CONTRACT_COLUMNS = [
    "address",
    "name",
    "slug",
    "url",
    "created",
    "contract_type",
    "token_standard",
    "symbol",
    "sourced",
]


def merged_contracts(contracts: DataFrame) -> DataFrame:
    """One whole contract row per exact address: latest ``sourced``, ties by
    greatest standard, then name, then slug."""
    return latest_per_key(
        contracts, ["address"], ["sourced", "token_standard", "name", "slug"]
    ).select(*CONTRACT_COLUMNS)


def contract_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract table after merging every landed contract record."""
    return merged_contracts(Tables(spark, tables_dir).contracts)


CURSOR_COLUMNS = ["address", "source", "provider", "cursor", "name", "default_page", "query", "created_at"]


def merged_cursors(cursors: DataFrame) -> DataFrame:
    """One cursor per (address, source, provider, page): latest written wins."""
    flat = cursors.select(
        "address",
        F.col("data_provider.source").alias("source"),
        F.col("data_provider.provider").alias("provider"),
        "cursor",
        F.col("data_provider.name").alias("name"),
        F.col("data_provider.default_page").alias("default_page"),
        "query",
        "created_at",
    )
    return latest_per_key(
        flat, ["address", "source", "provider", "cursor"], ["created_at", "query"]
    ).select(*CURSOR_COLUMNS)


def cursor_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor table after merging every landed page cursor."""
    return merged_cursors(Tables(spark, tables_dir).page_cursors)


REQUEST_LOG_COLUMNS = ["address", "chain", "source", "provider", "page", "created_at", "request"]


def merged_request_log(log: DataFrame) -> DataFrame:
    """One logged request per key; only a strictly newer row replaces the
    stored one, so among equal times the least request text (the earlier stored
    row) stays."""
    keys = ["address", "chain", "source", "provider", "page"]
    best = F.min(
        F.struct(
            (-F.unix_micros("created_at")).alias("_newest"),
            F.col("request").alias("_request"),
            F.col("created_at").alias("created_at"),
        )
    ).alias("_b")
    return log.groupBy(*keys).agg(best).select(
        *keys, F.col("_b.created_at").alias("created_at"), F.col("_b._request").alias("request")
    )


def request_log_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log after merging every logged wallet request."""
    return merged_request_log(Tables(spark, tables_dir).request_log)
