"""Jobs that follow up what other jobs discovered: the whole history of wallets found
in marketplace events, and statistics after contracts became known.

Both write their follow-ups to the tables of ``streaming.job_tables`` under ``root``
(a fresh folder by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.constants import DEFAULT_AS_OF
from tokenflow.operators import holdings as H
from tokenflow.plans import ledger as L
from tokenflow.plans import provider as PV
from tokenflow.plans.open_requests import keep_unfinished, wallet_chain
from tokenflow.plans.recorded import ingest_wallet_pages, request_contracts, resolved_contracts
from tokenflow.session import stored
from tokenflow.sources.tables import Tables
from tokenflow.streaming.job_tables import JobTables
from tokenflow.streaming.wallet_stats_stream import next_sequence, stats_store, summary_for


def discovered_wallet_ledger(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """The landed transfer history of every external wallet discovered in marketplace
    events, as ledger rows.  The page at which a wallet's chain of pages breaks off is
    requested, failed pages are routed to retry or the dead letters."""
    tables = JobTables(spark, root)
    t = Tables(spark, tables_dir)
    job = "discovered_wallet_ledger"
    wallets = stored(spark, PV.wallet_discovery(spark, tables_dir, as_of).select("address"), "wallets")
    latest, pages, asked = wallet_chain(t, wallets)
    transfers = ingest_wallet_pages(tables, job, t, pages)
    keep_unfinished(tables, job, t, asked, latest)
    return transfers


def new_contract_stats(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Statistics of the wallets that moved tokens of contracts new to the contract
    table, after resolving those from landed metadata.  Contracts without metadata are
    requested; wallets without valid statistics go to the dead letters."""
    tables = JobTables(spark, root)
    t = Tables(spark, tables_dir)
    job = "new_contract_stats"
    unknown = stored(spark, L.unknown_contract_discovery(spark, tables_dir).select("address"), "unknown")
    found = stored(spark, resolved_contracts(t, unknown), "found")
    tables.write("contracts", found, job)
    request_contracts(tables, job, unknown.join(found, "address", "left_anti"))

    wallets = stored(spark, L.wallets_of_contracts(t.transfer_events, found), "wallets")
    contracts = t.contracts.select(*L.CONTRACT_COLUMNS).unionByName(found)
    summary = stored(spark, summary_for(t.transfer_events, contracts, wallets, as_of), "summary")
    stats = H.wallet_stats(summary)
    stats_store(spark, tables.root).merge_batch(
        stats.withColumns({"computed_seq": F.lit(next_sequence()), "removed": F.lit(False)}), job
    )
    rejects = H.wallet_rejects(summary)
    tables.dead_letters(job, rejects, ["address"], F.col("reason"), F.col("address"))
    return stats
