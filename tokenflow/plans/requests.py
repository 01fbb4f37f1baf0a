"""Jobs over the landed request topics: decoding, page states, failure routes,
request de-duplication, time gates, cursors and contract resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenflow.functions.constants import (
    ANALYTICS_REQUEST_TTL_SECONDS,
    CONTRACT_REQUEST_TTL_SECONDS,
    ENDPOINT_CONTRACT,
    ENDPOINT_EVENTS,
    ENDPOINT_TRANSACTIONS,
    PAGE_REQUEST_TTL_SECONDS,
    TOPIC_ADDRESS_REQUEST,
    TOPIC_ANALYTICS_REQUEST,
    TOPIC_CONTRACT_REQUEST,
    TOPIC_EVENT_REQUEST,
    WALLET_PROVIDER,
)
from tokenflow.functions.longnum import number_order
from tokenflow.operators import failures as FR
from tokenflow.operators import normalize as N
from tokenflow.operators.chains import reachable
from tokenflow.operators.ledger import KEY_COLUMNS
from tokenflow.operators.merge import latest_per_key
from tokenflow.plans.provider import contract_metadata
from tokenflow.sources.responses import PAGE_KEY, latest_responses, latest_responses_of
from tokenflow.sources.tables import Tables
from tokenflow.sources.topics import RECORD_KEY, decode_envelopes, requests, requests_of_topics
from tokenflow.schemas import TRANSFER_FIELD_NAMES
from tokenflow.session import shared_work_dir


def event_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed topic record decoded into header fields and data, with
    undecodable records flagged ``valid = false``."""
    return decode_envelopes(Tables(spark, tables_dir).topic_records)


# -- requested pages and their states ---------------------------------------


def requested_pages(records: DataFrame) -> DataFrame:
    """Request records with the provider page each one asks for.

    Wallet, event-page and contract requests are read in one scan and one
    parse of the topic records; the endpoint, subject and page follow from
    the topic.
    """
    r = requests_of_topics(records, [TOPIC_ADDRESS_REQUEST, TOPIC_EVENT_REQUEST, TOPIC_CONTRACT_REQUEST])
    topic = F.col("topic")
    wallet, events = topic == TOPIC_ADDRESS_REQUEST, topic == TOPIC_EVENT_REQUEST
    return r.select(
        *RECORD_KEY,
        "key",
        "value",
        "tracking_id",
        "address",
        F.when(wallet | events, F.col("next_page")).alias("next_page"),
        "attempt",
        F.when(wallet, F.lit(ENDPOINT_TRANSACTIONS))
        .when(events, F.lit(ENDPOINT_EVENTS))
        .otherwise(F.lit(ENDPOINT_CONTRACT))
        .alias("endpoint"),
        F.when(events, F.col("slug")).otherwise(F.col("address")).alias("subject"),
        F.when(wallet, F.coalesce(F.col("next_page"), F.lit("0")))
        .when(events, F.coalesce(F.col("next_page"), F.lit("")))
        .otherwise(F.lit(""))
        .alias("page"),
    ).where(F.col("subject").isNotNull())


def page_states(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Each distinct requested page with its latest response and its state:
    pending (no response), ok, or failed."""
    state = (
        F.when(F.col("fetched_at").isNull(), F.lit("pending"))
        .when(F.col("ok"), F.lit("ok"))
        .otherwise(F.lit("failed"))
    )
    return latest_responses_of(responses, pages).select(
        *PAGE_KEY,
        state.alias("state"),
        "status_code",
        "error_kind",
        "fetched_at",
        "body",
        "url",
    )


def provider_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested provider page labelled ok, failed or pending by its
    latest landed response."""
    t = Tables(spark, tables_dir)
    return page_states(requested_pages(t.topic_records), t.responses).drop("url")


def routed_failures(tables: Tables) -> DataFrame:
    """Wallet and event page requests whose page failed, with their route."""
    pages = requested_pages(tables.topic_records).where(
        F.col("topic").isin(TOPIC_ADDRESS_REQUEST, TOPIC_EVENT_REQUEST)
    )
    states = page_states(pages, tables.responses).where(F.col("state") == "failed")
    failed = pages.join(states, PAGE_KEY)
    return FR.route_failures(failed)


def failure_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry or dead letter for every request whose page failed."""
    return routed_failures(Tables(spark, tables_dir)).select(
        *RECORD_KEY, "attempt", "route", "reason"
    )


def retry_requeue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests routed to retry, re-emitted with the attempt raised by one."""
    return FR.retries(routed_failures(Tables(spark, tables_dir)))


def dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure events for requests routed to dead letter."""
    return FR.dead_letters(routed_failures(Tables(spark, tables_dir)))


# -- wallet request bookkeeping ----------------------------------------------


def _wallet_page() -> Column:
    """Requested wallet page: the next page, else the provider default, else 0."""
    return F.coalesce(F.col("next_page"), F.col("default_page"), F.lit("0"))


REQUEST_KEY = ["address", "chain", "source", "provider", "page"]


def wallet_requests(records: DataFrame) -> DataFrame:
    """Wallet request records with their requested page."""
    return requests(records, TOPIC_ADDRESS_REQUEST).withColumn("page", _wallet_page())


def unlogged_requests(r: DataFrame, log: DataFrame, max_age_seconds: int | None = None) -> DataFrame:
    """Wallet requests whose key (null parts equal) is not in ``log``, one per
    key: the earliest record.  With ``max_age_seconds`` only log rows at most
    that old at the record's arrival count.  The anti-join matches null parts
    as equal, and the per-key pick aggregates partially before its shuffle."""
    logged = log.select(
        F.col("address").alias("_a"),
        F.col("chain").alias("_c"),
        F.col("source").alias("_s"),
        F.col("provider").alias("_p"),
        F.col("page").alias("_g"),
        F.col("created_at").alias("_t"),
    )
    cond = (
        (F.col("address").eqNullSafe(F.col("_a")))
        & (F.col("chain").eqNullSafe(F.col("_c")))
        & (F.col("source").eqNullSafe(F.col("_s")))
        & (F.col("provider").eqNullSafe(F.col("_p")))
        & (F.col("page").eqNullSafe(F.col("_g")))
    )
    if max_age_seconds is not None:
        cond = cond & (F.col("_t") >= F.col("arrived_at") - F.expr(f"INTERVAL {int(max_age_seconds)} SECONDS"))
    unlogged = r.join(logged, cond, "left_anti")
    first = unlogged.groupBy(*REQUEST_KEY).agg(
        F.min(F.struct("arrived_at", "partition", "offset", "topic")).alias("_first")
    )
    return first.select(
        "_first.topic",
        "_first.partition",
        "_first.offset",
        "address",
        "chain",
        "page",
        "source",
        "provider",
        F.col("_first.arrived_at").alias("arrived_at"),
    )


def request_dedup(spark: SparkSession, tables_dir: str, max_age_seconds: int | None = None) -> DataFrame:
    """Wallet requests not yet in the durable request log, one per key (the
    earliest record); with ``max_age_seconds`` only log rows that recent count."""
    t = Tables(spark, tables_dir)
    passed = unlogged_requests(wallet_requests(t.topic_records), t.request_log, max_age_seconds)
    return passed.select("topic", "partition", "offset", "address", "chain", "page")


def unfetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet page requests whose page has no cursor yet for the same address
    and provider."""
    t = Tables(spark, tables_dir)
    r = requests(t.topic_records, TOPIC_ADDRESS_REQUEST).where(F.col("address").isNotNull())
    r = r.withColumn("page", _wallet_page())
    cursors = t.page_cursors.select(
        F.col("address").alias("_a"), F.col("data_provider.provider").alias("_p"), F.col("cursor").alias("_c")
    )
    kept = r.join(
        cursors,
        (F.col("address") == F.col("_a")) & (F.col("provider") == F.col("_p")) & (F.col("page") == F.col("_c")),
        "left_anti",
    )
    return kept.select(*RECORD_KEY, "address", "provider", "page")


def resume_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested wallet and provider, the most recently written page
    cursor, or the provider's default first page."""
    t = Tables(spark, tables_dir)
    r = requests(t.topic_records, TOPIC_ADDRESS_REQUEST).where(
        F.col("address").isNotNull() & F.col("provider").isNotNull()
    )
    wanted = r.groupBy("address", "provider").agg(
        F.min(F.coalesce(F.col("default_page"), F.lit("0"))).alias("default_page")
    )
    cursors = t.page_cursors.select(
        "address", F.col("data_provider.provider").alias("provider"), "cursor", "created_at"
    ).withColumn("_n", number_order(F.col("cursor")))
    newest = latest_per_key(
        cursors, ["address", "provider"], ["created_at", "_n", "cursor"], ["cursor", "created_at"]
    )
    joined = wanted.join(newest, ["address", "provider"], "left")
    return joined.select(
        "address",
        "provider",
        F.coalesce(F.col("cursor"), F.col("default_page")).alias("cursor"),
        "created_at",
    )


# -- time gate ----------------------------------------------------------------


def gate_inputs(records: DataFrame) -> DataFrame:
    """Gated request records with their gate key and suppression window, read
    in one scan: wallet page requests are keyed by address, provider, page and
    attempt; analytics and contract requests by address."""
    r = requests_of_topics(records, [TOPIC_ADDRESS_REQUEST, TOPIC_ANALYTICS_REQUEST, TOPIC_CONTRACT_REQUEST])
    wallet = F.col("topic") == TOPIC_ADDRESS_REQUEST
    wallet_key = F.array(F.col("address"), F.col("provider"), _wallet_page(), F.col("attempt").cast("string"))
    return r.select(
        *RECORD_KEY,
        "arrived_at",
        F.to_json(F.when(wallet, wallet_key).otherwise(F.array(F.col("address")))).alias("gate_key"),
        F.when(wallet, F.lit(PAGE_REQUEST_TTL_SECONDS))
        .when(F.col("topic") == TOPIC_ANALYTICS_REQUEST, F.lit(ANALYTICS_REQUEST_TTL_SECONDS))
        .otherwise(F.lit(CONTRACT_REQUEST_TTL_SECONDS))
        .alias("ttl_seconds"),
    )


# Parts that one suppression window is cut into when successors are looked for.
SLICES = 20


def ttl_passes(gated: DataFrame) -> DataFrame:
    """Records that pass a time gate: per key, in arrival order, a record passes
    when nothing passed yet or at least the window has elapsed since the last
    record that passed; suppressed repeats do not extend the window.

    Each record's successor is the first record of its key arriving at least the
    window after it; the passing records are the chain of successors from the
    key's first record, followed by pointer doubling.

    The successor search never gathers a whole key in one task, so a request
    re-delivered millions of times is no hot spot, even within one suppression
    window.  Arrivals are cut into buckets, ``SLICES`` to a window.  The successor
    of a record in bucket ``b`` is either in bucket ``b + SLICES`` (a running window
    over that bucket, read backwards, finds the first record at or after the
    record's time plus the window) or, if that bucket holds none, the first record
    of the next non-empty bucket, found from one row per bucket.

    Returns ``topic, gate_key, partition, offset, arrived_at``.
    """
    group = ["topic", "gate_key"]
    node = F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
    spark = gated.sparkSession
    shared_work_dir(spark)
    # Every step below reads the gated records; they are cut from their
    # lineage once (one narrow row per record) so the topic JSON is parsed once.
    base = (
        gated.select(
            *group,
            "partition",
            "offset",
            node.alias("node"),
            F.unix_micros("arrived_at").alias("_t"),
            (F.col("ttl_seconds").cast("long") * F.lit(1_000_000)).alias("_ttl"),
        )
        .withColumn("_slice", F.expr(f"_ttl div {SLICES}"))
        .withColumn("_bucket", F.expr("(_t - pmod(_t, _slice)) div _slice"))
        .checkpoint()
    )
    recs = base.select(
        *group,
        "_bucket",
        "_t",
        "partition",
        "offset",
        "node",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_probe_of"),
    )
    probes = base.select(
        *group,
        (F.col("_bucket") + SLICES).alias("_bucket"),
        (F.col("_t") + F.col("_ttl")).alias("_t"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("string").alias("node"),
        F.lit(0).alias("_kind"),
        F.col("node").alias("_probe_of"),
    )
    backwards = Window.partitionBy(*group, "_bucket").orderBy(
        F.col("_t").desc(), F.col("_kind").desc(), F.col("partition").desc(), F.col("offset").desc()
    )
    nearest_after = F.last("node", ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    probed = (
        recs.unionByName(probes)
        .withColumn("_next", nearest_after)
        .where(F.col("_kind") == 0)
        .select(*group, "_bucket", F.col("_probe_of").alias("node"), F.col("_next").alias("succ"))
    )
    # A probe whose bucket has no later record takes the head of the next
    # non-empty bucket.  Heads and probe buckets are one row per bucket; read
    # backwards, a probe bucket's marker sorts before a head of the same bucket.
    heads = base.groupBy(*group, "_bucket").agg(
        F.min(F.struct("_t", "partition", "offset", "node")).alias("_h")
    ).select(*group, "_bucket", F.col("_h.node").alias("_head"), F.lit(1).alias("_kind"))
    markers = (
        base.select(*group, (F.col("_bucket") + SLICES).alias("_bucket"))
        .distinct()
        .select(*group, "_bucket", F.lit(None).cast("string").alias("_head"), F.lit(0).alias("_kind"))
    )
    later = Window.partitionBy(*group).orderBy(F.col("_bucket").desc(), F.col("_kind").asc())
    next_head = F.last("_head", ignorenulls=True).over(
        later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fallback = (
        heads.unionByName(markers)
        .withColumn("_fallback", next_head)
        .where(F.col("_kind") == 0)
        .select(*group, "_bucket", "_fallback")
    )
    succ = (
        probed.join(fallback, group + ["_bucket"], "left")
        .select(*group, "node", F.coalesce(F.col("succ"), F.col("_fallback")).alias("succ"))
        .checkpoint()
    )
    starts = base.groupBy(*group).agg(F.min(F.struct("_t", "partition", "offset", "node")).alias("_f")).select(
        *group, F.col("_f.node").alias("node")
    )
    passed = reachable(succ, starts, group)
    return base.join(passed.select(*group, "node"), group + ["node"], "left_semi").select(
        *group, "partition", "offset", F.timestamp_micros("_t").alias("arrived_at")
    )


def ttl_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request records that pass their time gate (five minutes for wallet pages,
    two hours for contract and analytics requests)."""
    return ttl_passes(gate_inputs(Tables(spark, tables_dir).topic_records)).select(*RECORD_KEY)


# -- contracts -----------------------------------------------------------------


def contract_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract request record with its landed metadata, if any."""
    t = Tables(spark, tables_dir)
    r = requests(t.topic_records, TOPIC_CONTRACT_REQUEST)
    meta = contract_metadata(t.responses).select(
        F.col("subject").alias("_subject"), "name", "slug", "token_standard", F.lit(True).alias("_found")
    )
    joined = r.join(meta, r["address"] == meta["_subject"], "left")
    return joined.select(
        *RECORD_KEY,
        "address",
        "tracking_id",
        F.coalesce(F.col("start_sync"), F.lit(False)).alias("start_sync"),
        F.coalesce(F.col("_found"), F.lit(False)).alias("resolved"),
        "name",
        "slug",
        "token_standard",
    )


# -- wallet ledger ingestion -------------------------------------------------------


def requested_wallet_pages(records: DataFrame) -> DataFrame:
    """Distinct (address, page) pairs asked for by wallet request records."""
    r = requests(records, TOPIC_ADDRESS_REQUEST).where(F.col("address").isNotNull())
    return r.select("address", F.coalesce(F.col("next_page"), F.lit("0")).alias("page")).distinct()


def unfetched_wallet_pages(tables: Tables, wanted: DataFrame) -> DataFrame:
    """The (address, page) pairs of ``wanted`` that have no page cursor yet."""
    done = tables.page_cursors.where(F.col("data_provider.provider") == WALLET_PROVIDER[1]).select(
        F.col("address").alias("_a"), F.col("cursor").alias("_c")
    )
    return wanted.join(done, (F.col("address") == F.col("_a")) & (F.col("page") == F.col("_c")), "left_anti")


def wallet_page_transfers(tables: Tables, wanted: DataFrame | None = None, keep_fetched: bool = False) -> DataFrame:
    """Transfers of requested, not yet fetched wallet pages that involve the
    requested wallet, one row per transfer key from the latest fetch.  A
    transfer on pages of both its wallets fetched at the same time keeps the
    greatest row, field by field, so the choice never depends on input order.

    ``wanted`` holds (address, page) pairs, by default those of the wallet
    request topic.  With ``keep_fetched`` the fetch time is kept as
    ``fetched_at``.
    """
    if wanted is None:
        wanted = requested_wallet_pages(tables.topic_records)
    return transfers_of_pages(tables, unfetched_wallet_pages(tables, wanted), keep_fetched)


def transfers_of_pages(tables: Tables, pages: DataFrame, keep_fetched: bool = False) -> DataFrame:
    """Transfers of the (address, page) pairs ``pages`` as ``wallet_page_transfers``
    gives them, whether the pages have a cursor or not."""
    # Only the fetches of these pages are deduplicated: the latest fetch of a
    # page is among that page's fetches.
    fetched = tables.responses.where(F.col("endpoint") == ENDPOINT_TRANSACTIONS).join(
        pages.select(F.col("address").alias("subject"), "page"), ["subject", "page"], "left_semi"
    )
    out = transfers_on(latest_responses(fetched).where("ok"))
    return out if keep_fetched else out.drop("fetched_at")


def transfers_on(latest: DataFrame) -> DataFrame:
    """Transfers on the ok responses ``latest``, one row per transfer key, with their ``fetched_at``."""
    transfers = N.wallet_log_filter(N.transfer_logs(latest, carry=["fetched_at"]))
    keyed = transfers.where(
        F.col("transaction_hash").isNotNull()
        & F.col("transaction_offset").isNotNull()
        & F.col("log_offset").isNotNull()
    )
    payload = [c for c in TRANSFER_FIELD_NAMES if c not in KEY_COLUMNS] + ["fetched_at"]
    return latest_per_key(keyed, KEY_COLUMNS, ["fetched_at"], payload).select(*TRANSFER_FIELD_NAMES, "fetched_at")


def wallet_ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows from the landed pages of requested wallets not yet fetched."""
    return wallet_page_transfers(Tables(spark, tables_dir))
