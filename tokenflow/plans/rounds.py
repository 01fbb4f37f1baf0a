"""Working through all requests in rounds, each serving what the last one asked for.

A page that landed asks for further pages: the next one of its wallet or collection,
the wallets that traded, the contracts whose tokens moved.  What each landed page asks
for is read from its body once.  The rounds then only follow those links, starting from
the pages that the requests name, and every round looks at the pages new in the last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.columns import json_value
from tokenflow.functions.constants import (
    DEFAULT_AS_OF,
    ENDPOINT_CONTRACT,
    ENDPOINT_EVENTS,
    ENDPOINT_TRANSACTIONS,
    TOPIC_CONTRACT_REQUEST,
    WALLET_PROVIDER,
)
from tokenflow.operators import normalize as N
from tokenflow.plans import provider as PV
from tokenflow.plans.open_requests import asked_pages, keep_open_requests, with_outcome
from tokenflow.session import stored
from tokenflow.sources.responses import PAGE_KEY, latest_responses, with_doc
from tokenflow.sources.tables import Tables
from tokenflow.sources.topics import requests
from tokenflow.streaming.job_tables import JobTables

TO = ["to_endpoint", "to_subject", "to_page"]


def _link(pages: DataFrame, endpoint: str, subject: Column, page: Column, to: tuple[str, Column, Column]) -> DataFrame:
    """A link from the page ``(endpoint, subject, page)`` to the page ``to``; one without a subject is skipped."""
    values = (F.lit(endpoint), subject, page, F.lit(to[0]), *to[1:])
    links = pages.select(*(value.alias(name) for name, value in zip([*PAGE_KEY, *TO], values)))
    return links.where("to_subject is not null").distinct()


def page_links(pages: DataFrame, t: Tables, as_of) -> DataFrame:
    """Which page asks for which, from the latest ok responses ``pages``."""

    def of(endpoint: str) -> DataFrame:
        return with_doc(pages.where(F.col("endpoint") == endpoint))

    subject, page, first = F.col("subject"), F.col("page"), F.lit("")
    syncing = requests(t.topic_records, TOPIC_CONTRACT_REQUEST).where("start_sync").select(F.col("address").alias("subject"))
    contracts = of(ENDPOINT_CONTRACT).join(syncing, "subject", "left_semi")
    slug = json_value(F.col("doc"), "$.collection.slug", "string")

    events = of(ENDPOINT_EVENTS)
    external = PV.address_types(t.responses, as_of).where(F.col("address_type") == "external").select("address")
    wallets = N.counterparties(N.marketplace_events(events)).join(external, "address", "left_semi")

    transactions = of(ENDPOINT_TRANSACTIONS)
    transfers = N.wallet_log_filter(N.transfer_logs(transactions)).select("subject", "page", "contract_address").distinct()
    unknown = transfers.join(t.contracts, F.col("contract_address") == F.col("address"), "left_anti")

    further, from_page = F.col("next_page"), F.col("from_page")
    links = [
        _link(contracts, ENDPOINT_CONTRACT, subject, page, (ENDPOINT_EVENTS, slug, first)),
        _link(PV.next_event_pages(events), ENDPOINT_EVENTS, F.col("slug"), from_page, (ENDPOINT_EVENTS, F.col("slug"), further)),
        _link(wallets, ENDPOINT_EVENTS, F.col("slug"), page, (ENDPOINT_TRANSACTIONS, F.col("address"), F.lit(WALLET_PROVIDER[3]))),
        _link(PV.next_wallet_pages(transactions), ENDPOINT_TRANSACTIONS, F.col("address"), from_page, (ENDPOINT_TRANSACTIONS, F.col("address"), further)),
        _link(unknown, ENDPOINT_TRANSACTIONS, subject, page, (ENDPOINT_CONTRACT, F.col("contract_address"), first)),
    ]
    return reduce(DataFrame.unionByName, links)


def follow_links(starts: DataFrame, links: DataFrame) -> DataFrame:
    """``starts`` and all pages they lead to, with the ``round`` that first asks for them.

    Pages hand on their ``tracking_id``, and collection pages the ``contract`` they belong to.
    """
    spark = starts.sparkSession
    inherited = ["tracking_id", "contract"]
    rounds = [stored(spark, starts.select(*PAGE_KEY, *inherited, F.lit(1).alias("round")), "round")]
    from_contract, to_events = F.col("endpoint") == ENDPOINT_CONTRACT, F.col("to_endpoint") == ENDPOINT_EVENTS
    contract = F.when(to_events, F.when(from_contract, F.col("subject")).otherwise(F.col("contract")))
    while not rounds[-1].isEmpty():
        asked = rounds[-1].join(links, PAGE_KEY).withColumn("contract", contract)
        new = asked.groupBy(*(F.col(to).alias(name) for name, to in zip(PAGE_KEY, TO))).agg(F.min(F.struct(*inherited)).alias("from"))
        seen = reduce(DataFrame.unionByName, rounds).select(*PAGE_KEY)
        new = new.join(seen, PAGE_KEY, "left_anti").select(*PAGE_KEY, "from.*", F.lit(len(rounds) + 1).alias("round"))
        rounds.append(stored(spark, new, "round"))
    return reduce(DataFrame.unionByName, rounds)


def request_rounds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """All pages that the requests lead to, the round that reaches each, and how it ended.

    Round 1 takes the landed requests and those that an earlier run with the same
    ``root`` kept.  Whole requests are kept for the next run: for pages that have not
    landed, and with one more attempt for failed pages worth another try; other failed
    pages go to the dead letters.  A kept retry counts as an attempt once a newer
    response has landed: running again without new responses changes nothing.
    """
    tables = JobTables(spark, root, as_of)
    t = Tables(spark, tables_dir)
    asked = stored(spark, asked_pages(t, tables), "asked-pages")
    served = t.responses.where(F.col("endpoint").isin(ENDPOINT_TRANSACTIONS, ENDPOINT_EVENTS, ENDPOINT_CONTRACT))
    latest = stored(spark, latest_responses(served).drop("doc"), "latest-responses")
    links = stored(spark, page_links(latest.where("ok"), t, as_of), "page-links")

    request = F.coalesce("own", "kept")
    starts = asked.select(
        *PAGE_KEY,
        request["tracking_id"].alias("tracking_id"),
        F.when(F.col("endpoint") == ENDPOINT_EVENTS, request["address"]).alias("contract"),
    )
    reached = follow_links(starts, links).join(asked, PAGE_KEY, "left").join(latest.drop("body"), PAGE_KEY, "left")
    done = stored(spark, with_outcome(reached), "request-rounds")
    keep_open_requests(tables, "request_rounds", done)
    return done.select(*PAGE_KEY, "round", "state", "attempt")
