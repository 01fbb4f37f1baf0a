"""The whole flow in one job: from submitted collections to wallet statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.columns import instant
from tokenflow.functions.constants import DEFAULT_AS_OF, WALLET_PROVIDER
from tokenflow.operators import holdings as H
from tokenflow.operators.ledger import KEY_COLUMNS, LEDGER_COLUMNS, keyed_records, with_ledger_key
from tokenflow.plans import contracts as C
from tokenflow.plans import provider as PV
from tokenflow.plans import requests as RQ
from tokenflow.plans.open_requests import keep_unfinished, wallet_chain
from tokenflow.plans.recorded import ledger_rows, request_contracts, request_first_pages, resolved_contracts
from tokenflow.session import fresh_subdir
from tokenflow.sources.tables import Tables
from tokenflow.streaming.job_tables import JobTables


def collection_backfill(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Run the whole flow once over the landed tables and return the wallet
    statistics it ends with.

    Each step works on what the one before found: submitted collections with sync
    on -> marketplace events reachable from their first pages -> external
    counterparties whose history was not requested before -> all their landed pages
    in a row -> transfers merged into the ledger -> contracts seen there for the
    first time, resolved from landed metadata -> statistics of all wallets.  Pages
    and contracts that have not landed are left as requests for the next run.  Every
    step's table is written under ``root`` (a fresh folder under the session's
    checkpoint folder by default), which also cuts the lineage between steps.
    """
    root = root or fresh_subdir(spark, "backfill")
    t = Tables(spark, tables_dir)
    kept = JobTables(spark, root)
    job = "collection_backfill"

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(root, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    synced = stage("contract_sync", C.synced_contracts(t))
    kept.write("contracts", t.contracts, "landed")
    kept.write("contracts", resolved_contracts(t, synced), "submitted")
    first_pages = C.first_page_requests(synced)
    request_first_pages(kept, job, first_pages)

    events = stage("marketplace_events", PV.reachable_events(t.responses, first_pages.select("slug")))
    wallets = stage("wallet_requests", new_wallets(t, events, as_of))
    latest, pages, asked = wallet_chain(t, wallets)
    keep_unfinished(kept, job, t, asked, latest)
    pages = pages.select(F.col("subject").alias("address"), "page")
    wanted = RQ.requested_wallet_pages(t.topic_records).unionByName(pages).distinct()
    landed = with_ledger_key(keyed_records(t.transfer_events)).select(*LEDGER_COLUMNS)
    fetched = ledger_rows(RQ.wallet_page_transfers(t, wanted, keep_fetched=True)).select(*LEDGER_COLUMNS)
    stored_before = kept.table("ledger").exists()
    kept.write("ledger", landed.unionByName(fetched), job)
    # One row per transfer key, read by both steps below.  A ledger's first batch is
    # that already; with earlier batches the stored ledger is merged once more.
    ledger = stage("merged_ledger", kept.read("ledger")) if stored_before else kept.table("ledger").raw()

    known = kept.read("contracts").select("address")
    unknown = stage(
        "new_contracts",
        ledger.select(F.col("contract_address").alias("address")).where("address is not null").distinct()
        .join(known, "address", "left_anti"),
    )
    kept.write("contracts", resolved_contracts(t, unknown), "discovered")
    contracts = kept.read("contracts")
    request_contracts(kept, job, unknown.join(contracts, "address", "left_anti"))

    holdings = ledger.select(*KEY_COLUMNS, *H.HOLDING_FIELDS)
    enriched = H.enrich_standard(holdings, H.contract_standards(contracts))
    summary = H.wallet_summary(H.wallet_rows(enriched), instant(as_of))
    return stage("wallet_stats", H.wallet_stats(summary))


def new_wallets(t: Tables, events: DataFrame, as_of) -> DataFrame:
    """External counterparties of ``events`` whose first page was never requested."""
    logged = t.request_log.where(
        (F.col("provider") == WALLET_PROVIDER[1]) & (F.col("page") == WALLET_PROVIDER[3])
    ).select("address")
    return PV.external_counterparties(events, t.responses, as_of).join(logged, "address", "left_anti")
