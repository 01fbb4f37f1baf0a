"""What processing the landed request records leads to, as events for the topics.

Every output belongs to the request record that caused it: the transfers of a wallet
page that landed, the events of a marketplace page, a contract found, a retry after a
failure.  Outputs that no record causes, such as recomputations after ledger changes,
have none.  ``envelope_lineage`` gives their headers, ``topic_publish`` the records
written to the topics.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.columns import instant, json_value, strip_credentials
from tokenflow.functions.constants import (
    DEFAULT_AS_OF,
    ENDPOINT_CONTRACT,
    ENDPOINT_EVENTS,
    ENDPOINT_TRANSACTIONS,
    TOPIC_ADDRESS_REQUEST,
    TOPIC_ANALYTICS_REQUEST,
    TOPIC_ANALYTICS_RESULT,
    TOPIC_CONTRACT,
    TOPIC_CONTRACT_REQUEST,
    TOPIC_CURSOR,
    TOPIC_EVENT_REQUEST,
    TOPIC_FAILURE,
    TOPIC_MARKET_EVENT,
    TOPIC_TRANSACTION_EVENT,
)
from tokenflow.operators import failures as FR
from tokenflow.operators import holdings as H
from tokenflow.operators import normalize as N
from tokenflow.operators.envelopes import LINEAGE, ORIGIN_TYPE, header
from tokenflow.plans import provider as PV
from tokenflow.plans import requests as RQ
from tokenflow.plans.holdings import wallet_stats
from tokenflow.plans.ledger import changed_wallet_set
from tokenflow.plans.open_requests import wallet_request
from tokenflow.schemas import TRANSFER_FIELD_NAMES
from tokenflow.session import fresh_subdir, stored
from tokenflow.sources.responses import PAGE_KEY, latest_responses, with_doc
from tokenflow.sources.tables import Tables
from tokenflow.sources.topics import RECORD_KEY, requests
from tokenflow.streaming.topic_log import TopicLog

OUTPUT = ["output_kind", "to_topic", "to_key", "item", "data"]


def _json(fields: dict[str, Column]) -> Column:
    return F.to_json(F.struct(*(c.alias(name) for name, c in fields.items())), {"ignoreNullFields": "false"})


def _fields(names: list[str]) -> dict[str, Column]:
    """Columns under the names they have in events, such as ``tokenId``."""
    first_lower = {name: name.title().replace("_", "") for name in names}
    return {camel[0].lower() + camel[1:]: F.col(name) for name, camel in first_lower.items()}


def _output(rows: DataFrame, kind: str, topic: str | Column, key: Column, item: Column, data: Column) -> DataFrame:
    """``rows`` as outputs; ``item`` tells the outputs of one kind and record apart."""
    topic = F.lit(topic) if isinstance(topic, str) else topic
    values = dict(zip(OUTPUT, (F.lit(kind), topic, key, item.cast("string"), data)))
    carried = [c for c in [*PAGE_KEY, *RECORD_KEY, "parent"] if c in rows.columns]
    return rows.select(*carried, *(value.alias(name) for name, value in values.items()))


def _with_parent(records: DataFrame) -> DataFrame:
    """Request records with the header fields that their outputs inherit."""
    doc = F.try_parse_json(F.col("value"))
    parent = F.struct(
        json_value(doc, "$.header.eventId", "string").alias("event_id"),
        json_value(doc, "$.header.trackingId", "string").alias("tracking_id"),
        json_value(doc, "$.header.dataType", "string").alias("data_type"),
        F.try_variant_get(doc, "$.header.origin", ORIGIN_TYPE).alias("origin"),
    )
    return records.withColumns({"parent": parent, "syncs": json_value(doc, "$.data.startSync", "boolean")})


def _wallet_page_outputs(pages: DataFrame, contracts: DataFrame) -> list[DataFrame]:
    pages = pages.where(F.col("endpoint") == ENDPOINT_TRANSACTIONS)
    transfers = N.wallet_log_filter(N.transfer_logs(pages, carry=["endpoint"]))
    more = json_value(F.col("doc"), "$.data.pagination.has_more", "boolean")
    number = F.coalesce(json_value(F.col("doc"), "$.data.pagination.page_number", "bigint"), F.lit(0))
    unseen = (
        transfers.select(*PAGE_KEY, F.col("contract_address").alias("address"))
        .where("address is not null")
        .distinct()
        .join(contracts.select("address"), "address", "left_anti")
    )
    cursor = {
        "address": F.col("subject"),
        "cursor": F.col("page"),
        "query": strip_credentials(F.col("url")),
        "createdAt": F.col("fetched_at"),
    }
    following = pages.where(more).withColumn("address", F.col("subject"))
    event = _json(_fields(TRANSFER_FIELD_NAMES))
    place = F.concat_ws("-", "transaction_hash", "transaction_offset", "log_offset")
    new_contract = _json({"address": F.col("address"), "attempt": F.lit(1), "startSync": F.lit(False)})
    return [
        _output(
            transfers, "transfer", TOPIC_TRANSACTION_EVENT,
            F.coalesce("transaction_hash", F.sha2(event, 256)), F.concat_ws("-", place, F.sha2(event, 256)), event,
        ),
        _output(pages, "cursor", TOPIC_CURSOR, F.col("subject"), F.lit(""), _json(cursor)),
        _output(
            following, "next_wallet_page", TOPIC_ADDRESS_REQUEST,
            F.col("subject"), F.lit(""), _json(wallet_request((number + 1).cast("string"))),
        ),
        _output(unseen, "contract_request", TOPIC_CONTRACT_REQUEST, F.col("address"), F.col("address"), new_contract),
    ]


def _event_page_outputs(pages: DataFrame, responses: DataFrame, as_of) -> list[DataFrame]:
    pages = pages.where(F.col("endpoint") == ENDPOINT_EVENTS)
    key = {"endpoint": F.lit(ENDPOINT_EVENTS), "subject": F.col("slug")}
    events = N.marketplace_events(pages).withColumns(key)
    external = PV.address_types(responses, as_of).where(F.col("address_type") == "external").select("address")
    parties = events.select(*PAGE_KEY, F.explode(F.array("to_address", "from_address")).alias("address"))
    wallets = parties.distinct().join(external, "address", "left_semi")
    next_page = json_value(F.col("doc"), "$.next", "string")
    request = {
        "address": F.lit(None).cast("string"),
        "marketSlug": F.col("subject"),
        "nextPage": next_page,
        "attempt": F.lit(1),
    }
    event = _json(_fields([c for c in events.columns if c not in (*PAGE_KEY, "slug", "position")]))
    return [
        _output(
            events, "marketplace_event", TOPIC_MARKET_EVENT,
            F.coalesce("transaction_hash", "to_address", F.sha2(event, 256)), F.col("position"), event,
        ),
        _output(
            pages.where(next_page != ""), "next_event_page_request", TOPIC_EVENT_REQUEST,
            F.col("subject"), F.lit(""), _json(request),
        ),
        _output(
            wallets, "wallet_request", TOPIC_ADDRESS_REQUEST,
            F.col("address"), F.col("address"), _json(wallet_request(F.lit("0"))),
        ),
    ]


def _contract_outputs(pages: DataFrame) -> list[DataFrame]:
    found = N.contract_metadata(pages.where(F.col("endpoint") == ENDPOINT_CONTRACT)).withColumns(
        {"endpoint": F.lit(ENDPOINT_CONTRACT), "page": F.lit(""), "address": F.col("subject")}
    )
    names = ["address", "name", "slug", "url", "created", "contract_type", "token_standard", "symbol"]
    first_page = {
        "address": F.col("address"),
        "marketSlug": F.col("slug"),
        "nextPage": F.lit(None).cast("string"),
        "attempt": F.lit(1),
    }
    return [
        _output(found, "contract", TOPIC_CONTRACT, F.col("address"), F.lit(""), _json(_fields(names))),
        _output(
            found.where("slug is not null"), "first_event_page_request", TOPIC_EVENT_REQUEST,
            F.col("address"), F.lit(""), _json(first_page),
        ),
    ]


def _failure_outputs(t: Tables) -> list[DataFrame]:
    """Failed requests: again with one more attempt, or given up."""
    failed = _with_parent(RQ.routed_failures(t))
    source, provider = FR.provider_of_topic(F.col("topic"))
    failure = {
        "originalEvent": F.col("value"),
        "request": strip_credentials(F.col("url")),
        "error": F.col("reason"),
        "dataSource": source,
        "dataProvider": provider,
    }
    retries = failed.where(F.col("route") == FR.ROUTE_RETRY)
    dead = failed.where(F.col("route") == FR.ROUTE_DEAD_LETTER)
    return [
        _output(retries, "retry", F.col("topic"), F.col("key"), F.lit(""), FR.raised_data(F.col("value"), F.col("attempt") + 1)).drop(*PAGE_KEY),
        _output(dead, "failure", TOPIC_FAILURE, F.col("key"), F.lit(""), _json(failure)).drop(*PAGE_KEY),
    ]


def _analytics_outputs(spark: SparkSession, t: Tables, as_of) -> list[DataFrame]:
    """Statistics asked for, and requests for the wallets of changed transfers."""
    asked = _with_parent(requests(t.topic_records, TOPIC_ANALYTICS_REQUEST))
    results = asked.select(*RECORD_KEY, "parent", "address").join(wallet_stats(spark, t.tables_dir, as_of), "address")
    wallet = F.col("address")
    request = {"address": wallet, "assetContractAddress": F.lit(None).cast("string"), "tokenId": F.lit(None).cast("string")}
    return [
        _output(results, "wallet_stats", TOPIC_ANALYTICS_RESULT, wallet, F.lit(""), _json(_fields(H.STATS_COLUMNS))),
        _output(changed_wallet_set(t), "analytics_request", TOPIC_ANALYTICS_REQUEST, wallet, wallet, _json(request)),
    ]


def output_events(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every output of the landed records with its header ``h``, topic, key and data."""
    t = Tables(spark, tables_dir)
    asked = _with_parent(RQ.requested_pages(t.topic_records)).select(*PAGE_KEY, *RECORD_KEY, "parent", "syncs")
    fetches = t.responses.join(asked.select(*PAGE_KEY).distinct(), PAGE_KEY, "left_semi")
    latest = latest_responses(fetches).where("ok").drop("doc", "ok")
    pages = with_doc(stored(spark, latest, "requested-pages"))
    of_pages = None
    for part in [
        *_wallet_page_outputs(pages, t.contracts),
        *_event_page_outputs(pages, t.responses, as_of),
        *_contract_outputs(pages),
    ]:
        of_pages = part if of_pages is None else of_pages.unionByName(part)
    outputs = asked.join(of_pages, PAGE_KEY).where(
        (F.col("output_kind") != "first_event_page_request") | F.col("syncs")
    ).drop(*PAGE_KEY, "syncs")
    for part in [*_failure_outputs(t), *_analytics_outputs(spark, t, as_of)]:
        outputs = outputs.unionByName(part, allowMissingColumns=True)
    return outputs.withColumn("h", _headers(instant(as_of)))


def _headers(now: Column) -> Column:
    """The header of each output, by its kind."""
    source, provider = FR.provider_of_topic(F.col("topic"))
    row = F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"), "item")
    parent = F.col("parent")
    branches = F.when(F.lit(False), None)
    for kind, (data_type, _, _) in LINEAGE.items():
        made = header(
            kind, parent["event_id"], parent["tracking_id"], parent["origin"], source, provider, row, now,
            data_type=parent["data_type"] if data_type is None else None,
        )
        branches = branches.when(F.col("output_kind") == kind, made)
    return branches


def envelope_lineage(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The header of every output event: its id, time, data type, version, tracking id
    and origins, beside the request record that caused it."""
    return output_events(spark, tables_dir, as_of).select(
        *RECORD_KEY,
        "output_kind",
        F.col("h.eventId").alias("event_id"),
        F.col("h.eventTimestamp").try_cast("timestamp").alias("event_timestamp"),
        F.col("h.dataType").alias("data_type"),
        F.col("h.version").alias("version"),
        F.col("h.trackingId").alias("tracking_id"),
        F.col("h.origin").alias("origin"),
    )


def topic_publish(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    root: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Publish every output event to its topic under ``root`` (a fresh folder by default)
    and return the published ``topic, key, value`` records.  Values are JSON with explicit
    nulls.  Publishing a ``batch`` of the same name again, as after a failure, adds
    nothing; without a name it is a new batch."""
    log = TopicLog(spark, os.path.join(root or fresh_subdir(spark, "published"), "topics"))
    batch = batch or uuid.uuid4().hex
    if not log.holds(batch):
        log.publish(_topic_records(output_events(spark, tables_dir, as_of)), batch)
    return log.read(batch)


def _topic_records(outputs: DataFrame) -> DataFrame:
    """Output events as ``topic, key, value``, the value being the whole event as JSON."""
    value = F.concat(
        F.lit('{"header":'), F.to_json("h", {"ignoreNullFields": "false"}), F.lit(',"data":'), F.col("data"), F.lit("}")
    )
    return outputs.select(F.col("to_topic").alias("topic"), F.col("to_key").alias("key"), value.alias("value"))
