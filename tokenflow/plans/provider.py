"""Jobs over landed provider responses: normalisation, paging and discovery.

Every job reads the latest fetch of each page (``sources.responses``) and works
on all subjects at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenflow.functions.columns import instant, json_value, strip_credentials
from tokenflow.functions.constants import (
    ADDRESS_TYPE_TTL_DAYS,
    DEFAULT_AS_OF,
    ENDPOINT_ABI,
    ENDPOINT_CONTRACT,
    ENDPOINT_EVENTS,
    ENDPOINT_TRANSACTIONS,
    TRANSFER_CHAIN,
    WALLET_PROVIDER,
)
from tokenflow.functions.longnum import limbs, number_order, text_of_limb_sums
from tokenflow.operators import normalize as N
from tokenflow.operators.chains import reachable
from tokenflow.operators.merge import latest_per_key
from tokenflow.sources.responses import latest_responses, ok_responses, with_doc
from tokenflow.session import shared_work_dir
from tokenflow.sources.tables import Tables


# -- wallet transaction pages ------------------------------------------------


def transfer_log_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One transfer row per decoded Transfer log of every ok wallet page."""
    pages = ok_responses(Tables(spark, tables_dir).responses, ENDPOINT_TRANSACTIONS)
    return N.transfer_logs(pages)


def wallet_log_filter(spark: SparkSession, tables_dir: str, wallet: str | None = None) -> DataFrame:
    """Extracted transfers that involve the page's wallet (or ``wallet``)."""
    return N.wallet_log_filter(transfer_log_extract(spark, tables_dir), wallet)


def numbered_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next numbered page request for every ok wallet page saying more follow."""
    return next_wallet_pages(ok_responses(Tables(spark, tables_dir).responses, ENDPOINT_TRANSACTIONS))


def next_wallet_pages(pages: DataFrame) -> DataFrame:
    has_more = F.coalesce(json_value(F.col("doc"), "$.data.pagination.has_more", "boolean"), F.lit(False))
    number = F.coalesce(json_value(F.col("doc"), "$.data.pagination.page_number", "bigint"), F.lit(0))
    return pages.where(has_more).select(
        F.col("subject").alias("address"),
        F.col("page").alias("from_page"),
        (number + 1).cast("string").alias("next_page"),
        F.lit(1).alias("attempt"),
    )


def page_cursor_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A cursor for every fetched wallet page, with its query stripped of
    credentials and whether more pages follow."""
    return cursors_of(ok_responses(Tables(spark, tables_dir).responses, ENDPOINT_TRANSACTIONS))


def cursors_of(pages: DataFrame) -> DataFrame:
    source, provider = WALLET_PROVIDER[0], WALLET_PROVIDER[1]
    return pages.select(
        F.col("subject").alias("address"),
        F.col("page").alias("cursor"),
        strip_credentials(F.col("url")).alias("query"),
        F.col("fetched_at").alias("created_at"),
        F.coalesce(
            json_value(F.col("doc"), "$.data.pagination.has_more", "boolean"), F.lit(False)
        ).alias("has_more"),
        F.lit(source).alias("source"),
        F.lit(provider).alias("provider"),
    )


def last_page_reopen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's highest fetched page when it said no more pages follow,
    so that a refresh fetches it again."""
    cursors = page_cursor_log(spark, tables_dir)
    numbered = cursors.withColumn("_n", number_order(F.col("cursor"))).where(F.col("_n").isNotNull())
    last = latest_per_key(
        numbered, ["address"], ["_n", "cursor"], ["cursor", "created_at", "has_more"]
    )
    return last.where(~F.col("has_more")).select("address", "cursor", "created_at")


# -- marketplace event pages -------------------------------------------------


def marketplace_event_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event of every ok marketplace event page."""
    pages = ok_responses(Tables(spark, tables_dir).responses, ENDPOINT_EVENTS)
    return N.marketplace_events(pages)


def token_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next page request for every ok event page with a continuation cursor."""
    return next_event_pages(ok_responses(Tables(spark, tables_dir).responses, ENDPOINT_EVENTS))


def next_event_pages(pages: DataFrame) -> DataFrame:
    nxt = json_value(F.col("doc"), "$.next", "string")
    return pages.where(nxt.isNotNull() & (nxt != "")).select(
        F.col("subject").alias("slug"),
        F.col("page").alias("from_page"),
        nxt.alias("next_page"),
        F.lit(1).alias("attempt"),
    )


def counterparty_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient then sender of every normalised event, without absent or zero
    addresses."""
    return N.counterparties(marketplace_event_normalize(spark, tables_dir))


def _token_links(latest: DataFrame) -> DataFrame:
    """Event pages as chain links: an ok page's non-empty ``next`` points to
    the page with that cursor, when such a page was fetched."""
    nxt = json_value(F.col("doc"), "$.next", "string")
    nodes = latest.select(
        "endpoint",
        "subject",
        F.col("page").alias("node"),
        F.when(F.col("ok") & nxt.isNotNull() & (nxt != ""), nxt).alias("_next"),
        "ok",
    )
    targets = latest.select("endpoint", "subject", F.col("page").alias("_target"))
    return nodes.join(
        targets,
        (nodes["endpoint"] == targets["endpoint"])
        & (nodes["subject"] == targets["subject"])
        & (nodes["_next"] == targets["_target"]),
        "left",
    ).select(nodes["endpoint"], nodes["subject"], "node", F.col("_target").alias("succ"), "ok")


def token_chain_pages(latest_events: DataFrame) -> DataFrame:
    """Event pages reachable from each slug's first page ``''``."""
    # The links are read by every round of the walk and by the final join:
    # cut them from the response dedup once, in the shared checkpoint folder.
    shared_work_dir(latest_events.sparkSession)
    links = _token_links(latest_events).checkpoint()
    starts = links.select("endpoint", "subject").distinct().withColumn("node", F.lit(""))
    reached = reachable(links, starts, ["endpoint", "subject"])
    return reached.join(links.select("endpoint", "subject", "node", "ok"), ["endpoint", "subject", "node"])


def numbered_chain_pages(latest_tx: DataFrame) -> DataFrame:
    """Wallet pages reachable from page ``'0'``: pages 0, 1, ... in a row, up to
    and including the first that is not ok or says no more follow.

    Hop ``n`` is page ``str(n)``; a run of consecutive pages is found with one
    running window per subject instead of a walk.  Page numbers beyond 64 bits
    cannot end such a run and are not looked at.
    """
    has_more = F.coalesce(json_value(F.col("doc"), "$.data.pagination.has_more", "boolean"), F.lit(False))
    pages = latest_tx.where(F.col("page").rlike("^(0|[1-9][0-9]{0,17})$")).select(
        "endpoint",
        "subject",
        F.col("page").alias("node"),
        F.col("page").cast("long").alias("hop"),
        "ok",
        (~(F.col("ok") & has_more)).cast("int").alias("_stop"),
    )
    w = Window.partitionBy("endpoint", "subject").orderBy("hop")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ranked = pages.withColumn("_rank", F.row_number().over(w) - 1).withColumn(
        "_stops_before", F.coalesce(F.sum("_stop").over(before), F.lit(0))
    )
    return ranked.where((F.col("hop") == F.col("_rank")) & (F.col("_stops_before") == 0)).select(
        "endpoint", "subject", "node", "hop", "ok"
    )


def page_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages reachable from every subject's first page by following
    continuations (event cursors and numbered wallet pages)."""
    responses = Tables(spark, tables_dir).responses
    token = token_chain_pages(latest_responses(responses, ENDPOINT_EVENTS))
    numbered = numbered_chain_pages(latest_responses(responses, ENDPOINT_TRANSACTIONS))
    both = token.unionByName(numbered)
    return both.select(
        "endpoint", "subject", F.col("node").alias("page"), F.col("hop").cast("int").alias("hop"), "ok"
    )


def marketplace_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised events of every event page reachable from its slug's first page."""
    return reachable_events(Tables(spark, tables_dir).responses)


def reachable_events(responses: DataFrame, slugs: DataFrame | None = None) -> DataFrame:
    """Events of the pages reachable from the first page of each slug, or of each of ``slugs``."""
    if slugs is not None:
        responses = responses.join(slugs.select(F.col("slug").alias("subject")), "subject", "left_semi")
    latest = latest_responses(responses, ENDPOINT_EVENTS)
    reached = token_chain_pages(latest).where("ok").select(
        "endpoint", "subject", F.col("node").alias("page")
    )
    # Only the fetches of reached pages go through the second dedup: the
    # latest fetch of a page is among that page's fetches.
    fetched = responses.where(F.col("endpoint") == ENDPOINT_EVENTS).join(
        reached, ["endpoint", "subject", "page"], "left_semi"
    )
    pages = latest_responses(fetched).where("ok")
    return N.marketplace_events(pages)


def sale_volume(events: DataFrame) -> DataFrame:
    """Per collection, UTC day and payment token of normalized marketplace
    events: sales, sales with a readable price, and the summed price in the
    token's base units.

    A price is read when it is whole-number text, of any length.  Prices are
    summed exactly, nine digits at a time, and ``volume`` is the sum's decimal
    text, null without a readable price.  The sums aggregate partially before
    their shuffle, so a collection with most of the sales is not gathered in
    one task.
    """
    sales = events.where(F.col("event_type") == "sale")
    price = F.when(F.col("total_price").rlike("^[0-9]+$"), limbs(F.col("total_price")))
    group = ["slug", "day", "payment_token_symbol"]
    first_limb = F.coalesce(F.col("limb"), F.lit(0)) == 0
    sums = F.array_sort(F.collect_list(F.when(F.col("limb").isNotNull(), F.struct("limb", "total"))))
    return (
        sales.select(
            "slug",
            F.to_date("transaction_time").alias("day"),
            "payment_token_symbol",
            F.posexplode_outer(price).alias("limb", "value"),
        )
        .groupBy(*group, "limb")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
        .groupBy(*group)
        .agg(
            F.sum(F.when(first_limb, F.col("n"))).alias("sales"),
            F.coalesce(F.sum(F.when(F.col("limb") == 0, F.col("n"))), F.lit(0)).alias("priced_sales"),
            sums.alias("_sums"),
        )
        .select(
            *group,
            "sales",
            "priced_sales",
            F.when(
                F.size("_sums") > 0, text_of_limb_sums(F.transform("_sums", lambda s: s["total"]))
            ).alias("volume"),
        )
    )


def marketplace_sale_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale counts and exact volume per collection, day and payment token,
    over the events of every reachable marketplace page."""
    return sale_volume(marketplace_event_ingest(spark, tables_dir))


# -- contract metadata and address types -------------------------------------


def contract_metadata(responses: DataFrame) -> DataFrame:
    pages = ok_responses(responses, ENDPOINT_CONTRACT).where(F.col("page") == "")
    return N.contract_metadata(pages)


def contract_metadata_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract records from the ok latest metadata response of every contract."""
    return contract_metadata(Tables(spark, tables_dir).responses)


def address_types(responses: DataFrame, as_of) -> DataFrame:
    """Latest ok ABI answer per address within the last 365 days, classified."""
    now = instant(as_of)
    abi = responses.where(
        (F.col("endpoint") == ENDPOINT_ABI)
        & F.col("status_code").between(200, 299)
        & (F.col("fetched_at") <= now)
        & (F.col("fetched_at") > now - F.expr(f"INTERVAL {ADDRESS_TYPE_TTL_DAYS} DAYS"))
    )
    ok = with_doc(abi).where("ok")
    latest = latest_per_key(
        ok.drop("doc", "ok"), ["subject"], ["fetched_at", "body"], ["fetched_at", "body", "status_code"]
    )
    return N.address_types(with_doc(latest))


def address_classify(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Contract, external wallet or unknown, for every address with a recent
    ABI answer."""
    return address_types(Tables(spark, tables_dir).responses, as_of)


def wallet_discovery(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transaction-history requests for marketplace counterparties known to be
    external wallets."""
    t = Tables(spark, tables_dir)
    return external_counterparties(marketplace_event_normalize(spark, tables_dir), t.responses, as_of)


def external_counterparties(events: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """First-page requests for the counterparties of ``events`` known to be external wallets."""
    parties = N.counterparties(events).select("address").distinct()
    external = address_types(responses, as_of).where(F.col("address_type") == "external")
    return parties.join(external.select("address"), "address", "left_semi").select(
        "address",
        F.lit(TRANSFER_CHAIN).alias("chain"),
        F.lit(WALLET_PROVIDER[1]).alias("provider"),
        F.lit(WALLET_PROVIDER[3]).alias("page"),
        F.lit(1).alias("attempt"),
    )
