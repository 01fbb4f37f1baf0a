"""Landed topic records: envelope decoding and typed request fields.

A record's value is a JSON envelope ``{"header": {...}, "data": {...}}``.  The
value is parsed once; header and request fields are then read by name with
strict types, so a missing or wrongly typed field is null and the record
survives.  Undecodable records are kept and flagged, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.functions.columns import (
    is_json_object,
    iso_instant,
    json_doc,
    json_is_object,
    json_value,
)
from tokenflow.functions.constants import (
    TOPIC_ADDRESS_REQUEST,
    TOPIC_ANALYTICS_REQUEST,
    TOPIC_CONTRACT_REQUEST,
    TOPIC_EVENT_REQUEST,
)

RECORD_KEY = ["topic", "partition", "offset"]


def parsed_records(records: DataFrame) -> DataFrame:
    """Records with the parsed value ``doc`` and ``has_data`` (value is a JSON
    object whose data is an object)."""
    doc = json_doc(F.col("value"))
    return records.withColumn("doc", doc).withColumn(
        "has_data",
        F.coalesce(is_json_object(F.col("value"), F.col("doc")), F.lit(False))
        & json_is_object(F.col("doc"), "$.data"),
    )


def decode_envelopes(records: DataFrame) -> DataFrame:
    """One row per record with its header fields and data, ``valid`` telling
    whether the value is an object with object header and data."""
    p = parsed_records(records)
    valid = F.col("has_data") & json_is_object(F.col("doc"), "$.header")

    def header(field: str):
        return F.when(valid, json_value(F.col("doc"), f"$.header.{field}", "string"))

    return p.select(
        "topic",
        "partition",
        "offset",
        "key",
        "arrived_at",
        valid.alias("valid"),
        header("eventId").alias("event_id"),
        header("trackingId").alias("tracking_id"),
        header("dataType").alias("data_type"),
        header("version").alias("version"),
        iso_instant(header("eventTimestamp")).alias("event_timestamp"),
        F.when(valid, F.get_json_object(F.col("value"), "$.data")).alias("data"),
    )


# Request fields, their JSON paths and types, and the topics that carry them.
_FIELDS = [
    ("chain", "$.data.chain", "string", [TOPIC_ADDRESS_REQUEST]),
    ("source", "$.data.dataProvider.source", "string", [TOPIC_ADDRESS_REQUEST]),
    ("provider", "$.data.dataProvider.provider", "string", [TOPIC_ADDRESS_REQUEST]),
    ("provider_name", "$.data.dataProvider.name", "string", [TOPIC_ADDRESS_REQUEST]),
    ("default_page", "$.data.dataProvider.defaultPage", "string", [TOPIC_ADDRESS_REQUEST]),
    ("slug", "$.data.marketSlug", "string", [TOPIC_EVENT_REQUEST]),
    ("next_page", "$.data.nextPage", "string", [TOPIC_ADDRESS_REQUEST, TOPIC_EVENT_REQUEST]),
    (
        "attempt",
        "$.data.attempt",
        "int",
        [TOPIC_ADDRESS_REQUEST, TOPIC_EVENT_REQUEST, TOPIC_CONTRACT_REQUEST],
    ),
    ("start_sync", "$.data.startSync", "boolean", [TOPIC_CONTRACT_REQUEST]),
    ("asset_contract_address", "$.data.assetContractAddress", "string", [TOPIC_ANALYTICS_REQUEST]),
    ("token_id", "$.data.tokenId", "string", [TOPIC_ANALYTICS_REQUEST]),
]

_COMMON = ["topic", "partition", "offset", "key", "value", "arrived_at"]


def _request_rows(records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of ``topics`` whose value holds an object ``data``, parsed once,
    with ``tracking_id``, ``address`` and each listed topic's own fields; a
    field another topic carries is null."""
    p = parsed_records(records.where(F.col("topic").isin(*topics))).where("has_data")
    doc = F.col("doc")
    fields = []
    for name, path, kind, carriers in _FIELDS:
        mine = [t for t in carriers if t in topics]
        if not mine:
            continue
        value = json_value(doc, path, kind)
        if len(mine) < len(topics):
            value = F.when(F.col("topic").isin(*mine), value)
        fields.append(value.alias(name))
    return p.select(
        *_COMMON,
        json_value(doc, "$.header.trackingId", "string").alias("tracking_id"),
        json_value(doc, "$.data.address", "string").alias("address"),
        *fields,
    )


def requests(records: DataFrame, topic: str) -> DataFrame:
    """Request records of one topic whose value holds an object ``data``,
    with the typed request fields of that topic."""
    return _request_rows(records, [topic])


def requests_of_topics(records: DataFrame, topics: list[str]) -> DataFrame:
    """Request records of several topics in one scan and one parse, with the
    fields of all of them (null where a topic does not carry a field)."""
    return _request_rows(records, list(topics))
