"""Wallet holding jobs over the landed transfer records and contract table.

Each job takes ``(spark, tables_dir)`` plus its parameters and returns a
DataFrame; nothing is collected.  All of them share one plan: the ledger (the
latest record per transfer key), the contract standard, the per-wallet rows
and the history window, so they agree with each other by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.columns import instant
from tokenflow.functions.constants import DEFAULT_AS_OF
from tokenflow.operators import holdings as H
from tokenflow.operators.ledger import KEY_COLUMNS, latest_ledger
from tokenflow.operators.month_ends import month_end_stats, utc_month
from tokenflow.session import shared_work_dir
from tokenflow.sources.tables import Tables


def holdings_ledger(tables: Tables) -> DataFrame:
    """Ledger rows with the fields the holdings read, plus the contract standard."""
    ledger = latest_ledger(tables.transfer_events, H.HOLDING_FIELDS)
    return H.enrich_standard(ledger, H.contract_standards(tables.contracts))


def history(tables: Tables, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    """Wallet rows of non-fungible contracts, ordered per history, long ones in pieces
    of ``piece_seconds``.  That reads the rows several times, so they are checkpointed
    first; without ``piece_seconds`` one task orders each whole history."""
    rows = H.wallet_rows(holdings_ledger(tables)).where(~H.is_fungible(F.col("token_standard")))
    if piece_seconds:
        shared_work_dir(tables.spark)
        return H.history_rows_by_length(rows.checkpoint(), piece_seconds)
    return H.history_rows(rows)


def periods(tables: Tables, as_of, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    return H.holding_periods(history(tables, piece_seconds), instant(as_of))


def summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    rows = H.wallet_rows(holdings_ledger(Tables(spark, tables_dir)))
    return H.wallet_summary(rows, instant(as_of), piece_seconds)


def wallet_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    """Per-wallet NFT statistics for every non-zero wallet of the ledger.

    Long histories are ordered in pieces of ``piece_seconds`` (see
    ``operators.holdings.history_rows_by_length``); ``None`` saves the checkpoint of the
    wallet rows where no single token's history is long.
    """
    return H.wallet_stats(summary(spark, tables_dir, as_of, piece_seconds))


def wallet_rejects(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    """Wallets whose statistics fail on a history without token id or contract."""
    return H.wallet_rejects(summary(spark, tables_dir, as_of, piece_seconds))


def wallet_stats_as_of_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every wallet at each month end of the ledger, each as of the
    first instant of the next month.

    The range of months is a subquery over the same ledger rows as the statistics, so
    Spark reads and deduplicates the transfer records once for both.
    """
    t = Tables(spark, tables_dir)
    month = utc_month(F.col("transaction_time"))
    # Without any time there are no months: the last one is before the first.
    first, last = F.coalesce(F.min(month), F.lit(0)), F.coalesce(F.max(month), F.lit(-1))
    ledger = latest_ledger(t.transfer_events, H.HOLDING_FIELDS)
    months = ledger.agg(F.struct(first.alias("first"), last.alias("last"))).scalar()
    return month_end_stats(H.wallet_rows(holdings_ledger(t)), months["first"], months["last"])


def collection_holders(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per contract, the wallets holding its tokens now and how many they hold."""
    rows = H.wallet_rows(holdings_ledger(Tables(spark, tables_dir)))
    return H.collection_holders(rows, instant(as_of))


def current_holdings(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tokens held now, the contracts they belong to (by first activity), and how many."""
    return wallet_stats(spark, tables_dir, as_of).select(
        "address", "tokens", "asset_contracts", "asset_contract_count"
    )


def hold_time_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Least, greatest and mean holding-period duration in whole days."""
    return wallet_stats(spark, tables_dir, as_of).select(
        "address", "hold_time_min", "hold_time_max", "hold_time_avg"
    )


def activity_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Number of holding periods and of periods of minted histories."""
    return wallet_stats(spark, tables_dir, as_of).select("address", "mints", "transactions")


def holding_periods(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    """Every holding period of every kept history."""
    p = periods(Tables(spark, tables_dir), as_of, piece_seconds)
    return p.where("kept").select(
        "address",
        "contract_address",
        "token_id",
        "period",
        "contract_name",
        "token_standard",
        "net_count",
        "duration_days",
        "minted",
        "transaction_hashes",
    )


def kept_history(tables: Tables, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    return history(tables, piece_seconds).where("kept")


def signed_movements(spark: SparkSession, tables_dir: str, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    """Each row of a kept history with its position and sign."""
    h = kept_history(Tables(spark, tables_dir), piece_seconds)
    return h.select(
        "address",
        "transaction_hash",
        "transaction_offset",
        "log_offset",
        "contract_address",
        "token_id",
        F.col("seq").cast("int").alias("seq"),
        F.col("sign").cast("int").alias("sign"),
        "transaction_time",
    )


def mint_origin(spark: SparkSession, tables_dir: str, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    """Whether each kept history starts with a transfer from the zero address."""
    h = kept_history(Tables(spark, tables_dir), piece_seconds)
    return (
        h.where(F.col("seq") == 1)
        .select(
            *H.HISTORY_KEY,
            F.col("first_from").eqNullSafe(F.lit(H.ZERO_ADDRESS)).alias("minted"),
        )
    )


def self_transfer_prune(spark: SparkSession, tables_dir: str, piece_seconds=H.PIECE_SECONDS) -> DataFrame:
    """Kept histories (not only self-transfers) with their number of rows."""
    h = kept_history(Tables(spark, tables_dir), piece_seconds)
    # The last row of a history (no next row) has the history's length as position.
    return h.where(F.col("next_sign").isNull()).select(
        *H.HISTORY_KEY, F.col("seq").cast("int").alias("transfers")
    )


def wallet_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows each wallet sent or received, a self-transfer once."""
    t = Tables(spark, tables_dir)
    ledger = latest_ledger(t.transfer_events, H.HOLDING_FIELDS)
    return H.wallet_rows(ledger).select(
        "address",
        *KEY_COLUMNS,
        "transaction_time",
        "from_address",
        "to_address",
        "contract_address",
        "contract_name",
        "token_id",
    )


def contract_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger row's contract token standard, one row per ledger row."""
    t = Tables(spark, tables_dir)
    ledger = latest_ledger(t.transfer_events, ["contract_address"])
    return H.enrich_standard(ledger, H.contract_standards(t.contracts)).select(
        *KEY_COLUMNS, "contract_address", "token_standard"
    )


def non_fungible_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows without an ERC20 standard; unknown contracts stay."""
    enriched = contract_enrich(spark, tables_dir)
    return enriched.where(~H.is_fungible(F.col("token_standard")))
