"""Jobs that also record what follows from their result.

Each returns the same rows as the plain job it wraps.  On the way it writes the
follow-ups to the tables of ``streaming.job_tables``: dead letters for records it
could not use, requests for the next run, and the keyed tables it maintains.
``root`` is the folder of those tables; without one a fresh folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.constants import (
    DEFAULT_AS_OF,
    ENDPOINT_CONTRACT,
    ENDPOINT_EVENTS,
    ENDPOINT_TRANSACTIONS,
    TOPIC_ADDRESS_REQUEST,
    TOPIC_CONTRACT,
    TOPIC_CONTRACT_REQUEST,
    TOPIC_EVENT_REQUEST,
    WALLET_PROVIDER,
)
from tokenflow.operators import failures as FR
from tokenflow.operators import normalize as N
from tokenflow.operators.envelopes import uuid_like
from tokenflow.operators.ledger import KEY_COLUMNS, with_ledger_key
from tokenflow.plans import contracts as C
from tokenflow.plans import ledger as L
from tokenflow.plans import provider as PV
from tokenflow.plans import requests as RQ
from tokenflow.plans.open_requests import keep_unfinished, wallet_request
from tokenflow.schemas import TRANSFER_FIELD_NAMES
from tokenflow.session import stored
from tokenflow.sources.changes import unreadable_changes
from tokenflow.sources.responses import PAGE_KEY, latest_responses, with_doc
from tokenflow.sources.tables import Tables
from tokenflow.sources.topics import RECORD_KEY
from tokenflow.streaming.job_tables import JobTables


def event_stream_scan(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Decoded topic records; undecodable ones are kept with their raw value."""
    decoded = RQ.event_stream_scan(spark, tables_dir)
    raw = Tables(spark, tables_dir).topic_records.select(*RECORD_KEY, "value")
    bad = decoded.where(~F.col("valid")).select(*RECORD_KEY).join(raw, RECORD_KEY)
    JobTables(spark, root).dead_letters(
        "event_stream_scan", bad, RECORD_KEY, F.lit("undecodable envelope"), F.col("value")
    )
    return decoded


def cdc_transfer_scan(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Addresses of ledger changes; changes without a readable document are logged."""
    skipped = unreadable_changes(Tables(spark, tables_dir).ledger_changes)
    JobTables(spark, root).dead_letters(
        "cdc_transfer_scan", skipped, ["key", "op", "after"], F.lit("no readable document"), F.col("after")
    )
    return L.cdc_transfer_scan(spark, tables_dir)


def ledger_record_validate(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ledger keys of landed records; records without one go to the dead letters."""
    checked = L.ledger_record_validate(spark, tables_dir)
    bad = checked.where(F.col("reason").isNotNull())
    JobTables(spark, root).dead_letters(
        "ledger_record_validate", bad, ["event_id"], F.col("reason"), F.col("event_id")
    )
    return checked


def unknown_contract_discovery(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Metadata requests for unseen contracts, kept for the next run; transfer
    records without a contract address go to the dead letters."""
    tables = JobTables(spark, root)
    found = L.unknown_contract_discovery(spark, tables_dir)
    nameless = Tables(spark, tables_dir).transfer_events.where(F.col("contract_address").isNull())
    tables.dead_letters(
        "unknown_contract_discovery", nameless, ["event_id"], F.lit("no contract address"), F.col("event_id")
    )
    request_contracts(tables, "unknown_contract_discovery", found)
    return found


def request_contracts(tables: JobTables, job: str, found: DataFrame) -> None:
    fields = {"address": F.col("address"), "attempt": F.lit(1), "startSync": F.lit(False)}
    tables.request(job, TOPIC_CONTRACT_REQUEST, found, "address", fields)


def contract_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge landed contract records into the contract table and return it."""
    tables = JobTables(spark, root)
    tables.write("contracts", Tables(spark, tables_dir).contracts, "contract_upsert")
    return tables.read("contracts")


def cursor_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge landed page cursors into the cursor table and return it."""
    tables = JobTables(spark, root)
    tables.write("cursors", L.cursor_upsert(spark, tables_dir), "cursor_upsert")
    return tables.read("cursors")


def request_log_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge landed wallet requests into the request log and return it."""
    tables = JobTables(spark, root)
    tables.write("request_log", L.request_log_upsert(spark, tables_dir), "request_log_upsert")
    return tables.read("request_log").drop("earliness")


def page_cursor_log(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cursors of all fetched wallet pages, merged into the cursor table."""
    fetched = PV.page_cursor_log(spark, tables_dir)
    JobTables(spark, root).write("cursors", stored_cursors(fetched), "page_cursor_log")
    return fetched


def stored_cursors(fetched: DataFrame) -> DataFrame:
    return fetched.withColumns(
        {"name": F.lit(WALLET_PROVIDER[2]), "default_page": F.lit(WALLET_PROVIDER[3])}
    )


def request_dedup(
    spark: SparkSession, tables_dir: str, max_age_seconds: int | None = None, root: str | None = None
) -> DataFrame:
    """Wallet requests that are not logged yet; those that pass are logged."""
    t = Tables(spark, tables_dir)
    passed = RQ.unlogged_requests(RQ.wallet_requests(t.topic_records), t.request_log, max_age_seconds)
    logged = passed.join(t.topic_records.select(*RECORD_KEY, "value").distinct(), RECORD_KEY).select(
        *RQ.REQUEST_KEY, F.col("arrived_at").alias("created_at"), F.col("value").alias("request")
    )
    JobTables(spark, root).write("request_log", logged, "request_dedup")
    return passed.select(*RECORD_KEY, "address", "chain", "page")


def keep_retries(tables: JobTables, job: str, routed: DataFrame) -> None:
    """Keep whole requests to try again, with one more attempt, made when they failed."""
    again = FR.reissued(F.col("value"), F.col("attempt") + 1, F.col("fetched_at"))
    tables.keep_events(job, routed.where(F.col("route") == FR.ROUTE_RETRY).withColumn("value", again))


def keep_dead_letters(tables: JobTables, job: str, routed: DataFrame) -> None:
    dead = FR.dead_letters(routed)
    tables.dead_letters(job, dead, [*RECORD_KEY, "request"], F.col("error"), F.col("original_event"))


def retry_requeue(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Requests to try again, appended to the requests of the next run."""
    routed = stored(spark, RQ.routed_failures(Tables(spark, tables_dir)).drop("body"), "failed-requests")
    keep_retries(JobTables(spark, root), "retry_requeue", routed)
    return FR.retries(routed)


def dead_letter(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Failure events of requests that are given up, appended to the dead letters."""
    routed = stored(spark, RQ.routed_failures(Tables(spark, tables_dir)).drop("body"), "failed-requests")
    keep_dead_letters(JobTables(spark, root), "dead_letter", routed)
    return FR.dead_letters(routed)


def contract_request_intake(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Submitted collections as contract requests; rejected ones go to the dead letters."""
    seeds = C.contract_request_intake(spark, tables_dir)
    JobTables(spark, root).dead_letters(
        "contract_request_intake",
        seeds.where(~F.col("accepted")),
        ["address", "submitted_at"],
        F.lit("metadata lookup failed"),
        F.col("address"),
    )
    return seeds


def contract_sync(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Submitted collections as contract records: the resolved ones are merged into
    the contract table and their first marketplace page requested, rejected ones go
    to the dead letters."""
    tables = JobTables(spark, root)
    t = Tables(spark, tables_dir)
    synced = stored(spark, C.synced_contracts(t), "synced-contracts")
    tables.write("contracts", resolved_contracts(t, synced), "contract_sync")
    request_first_pages(tables, "contract_sync", C.first_page_requests(synced))
    rejected = synced.where(F.col("status") == "rejected").select("address")
    answers = latest_responses(t.responses, ENDPOINT_CONTRACT).where("page = ''").drop("page")
    rejected = rejected.join(answers, F.col("address") == F.col("subject"))
    tables.dead_letters("contract_sync", rejected, ["address"], FR.error_text(), F.col("address"))
    return synced


def resolved_contracts(t: Tables, wanted: DataFrame) -> DataFrame:
    """Contract records of the addresses of ``wanted`` whose metadata has landed.

    The address asked for is the record's key, whatever the response calls it.
    """
    metadata = PV.contract_metadata(t.responses).withColumn("address", F.col("subject"))
    return metadata.join(wanted.select("address").distinct(), "address", "left_semi").select(*L.CONTRACT_COLUMNS)


def request_first_pages(tables: JobTables, job: str, first: DataFrame) -> None:
    fields = {
        "address": F.col("contract_address"),
        "marketSlug": F.col("slug"),
        "nextPage": F.col("next_page"),
        "attempt": F.col("attempt"),
    }
    tables.request(job, TOPIC_EVENT_REQUEST, first, "contract_address", fields)


def contract_resolve(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Contract requests with their metadata: resolved contracts are published,
    unresolved requests go to the dead letters."""
    tables = JobTables(spark, root)
    found = RQ.contract_resolve(spark, tables_dir)
    fields = {name: F.col(name) for name in ("address", "name", "slug", "token_standard")}
    tables.request("contract_resolve", TOPIC_CONTRACT, found.where("resolved"), "address", fields, F.col("tracking_id"))
    missing = found.where(~F.col("resolved"))
    tables.dead_letters("contract_resolve", missing, RECORD_KEY, F.lit("no metadata"), F.col("address"))
    return found


def request_wallets(tables: JobTables, job: str, wallets: DataFrame) -> None:
    tables.request(job, TOPIC_ADDRESS_REQUEST, wallets, "address", wallet_request(F.col("page")))


def marketplace_event_ingest(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Events of all reachable marketplace pages.  Pages that a reached page names
    but nobody fetched are requested, wallets found in the events too, and reached
    pages that failed are routed to retry or the dead letters."""
    tables = JobTables(spark, root, as_of)
    t = Tables(spark, tables_dir)
    job = "marketplace_event_ingest"
    latest = stored(spark, latest_responses(t.responses, ENDPOINT_EVENTS).drop("doc"), "event-pages")
    reached = PV.token_chain_pages(with_doc(latest)).select("endpoint", "subject", F.col("node").alias("page"))
    reached = stored(spark, reached, "reached-pages")
    pages = with_doc(latest.where("ok").join(reached, PAGE_KEY, "left_semi"))
    events = stored(spark, N.marketplace_events(pages), "marketplace-events")

    following = PV.next_event_pages(pages).select(
        F.lit(ENDPOINT_EVENTS).alias("endpoint"), F.col("slug").alias("subject"), F.col("next_page").alias("page")
    )
    keep_unfinished(tables, job, t, reached.unionByName(following), latest)
    request_wallets(tables, job, PV.external_counterparties(events, t.responses, as_of))
    return events


def ledger_rows(fetched: DataFrame) -> DataFrame:
    """Transfers read from pages as ledger rows; ids follow from the transfer key."""
    return with_ledger_key(
        fetched.withColumns(
            {
                "event_id": uuid_like(F.lit("transfer"), *(F.col(c) for c in KEY_COLUMNS)),
                "event_timestamp": F.col("fetched_at"),
            }
        )
    )


def wallet_ledger_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Transfers of requested wallet pages, merged into the ledger.  Every page read
    gets a cursor, the page after it is requested if there is one, contracts not seen
    before too, and failed pages are routed to retry or the dead letters."""
    tables = JobTables(spark, root)
    t = Tables(spark, tables_dir)
    job = "wallet_ledger_ingest"
    todo = RQ.unfetched_wallet_pages(t, RQ.requested_wallet_pages(t.topic_records)).select(
        F.lit(ENDPOINT_TRANSACTIONS).alias("endpoint"), F.col("address").alias("subject"), "page"
    )
    todo = stored(spark, todo, "wallet-pages")
    fetches = t.responses.where(F.col("endpoint") == ENDPOINT_TRANSACTIONS).join(todo, PAGE_KEY, "left_semi")
    latest = stored(spark, latest_responses(fetches).drop("doc"), "latest-responses")
    pages = with_doc(latest.where("ok"))
    transfers = ingest_wallet_pages(tables, job, t, pages)
    request_wallets(tables, job, PV.next_wallet_pages(pages).select("address", F.col("next_page").alias("page")))
    keep_unfinished(tables, job, t, todo, latest)
    return transfers


def ingest_wallet_pages(tables: JobTables, job: str, t: Tables, pages: DataFrame) -> DataFrame:
    """The transfers on landed wallet pages, merged into the ledger.  The pages get cursors,
    and contracts seen for the first time are requested."""
    transfers = stored(tables.spark, RQ.transfers_on(pages), "transfers")
    tables.write("ledger", ledger_rows(transfers), job)
    tables.write("cursors", stored_cursors(PV.cursors_of(pages)), job)
    seen = transfers.select(F.col("contract_address").alias("address")).where("address is not null").distinct()
    request_contracts(tables, job, seen.join(t.contracts, "address", "left_anti"))
    return transfers.select(*TRANSFER_FIELD_NAMES)
