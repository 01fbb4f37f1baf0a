"""Envelopes: fresh headers with lineage, and JSON publication to topics.

Every output event gets a header: event id, time, data type, version, tracking
id and origin list.  Whether the tracking id is inherited or new, and whether
the origin list is kept, emptied, reset to the provider or extended by it,
depends on the kind of output (``LINEAGE``).  Ids are derived from the parent
event, the output kind and the row's key, so re-running a job gives the same
ids (replays stay idempotent downstream); the event time is an explicit
argument, never the wall clock inside a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenflow.functions.constants import DATA_TYPE_VERSIONS

ORIGIN_TYPE = "array<struct<source: string, provider: string, sourcedTimestamp: string>>"

# Output kind -> (data type, tracking id rule, origin rule).
#   tracking: "new" or "inherit"
#   origin:   "empty", "keep", "provider" (the provider only) or "append"
LINEAGE = {
    "contract_request": ("AssetContractRequest", "new", "empty"),
    "contract": ("AssetContract", "inherit", "append"),
    "first_event_page_request": ("AssetContractEventRequest", "inherit", "provider"),
    "marketplace_event": ("AssetContractEvent", "new", "append"),
    "next_event_page_request": ("AssetContractEventRequest", "new", "provider"),
    "wallet_request": ("AddressRequest", "inherit", "keep"),
    "transfer": ("TransactionEvent", "inherit", "provider"),
    "next_wallet_page": ("AddressRequest", "inherit", "provider"),
    "cursor": ("DataProviderCursor", "inherit", "provider"),
    "analytics_request": ("AnalyticsRequest", "new", "empty"),
    "wallet_stats": ("AnalyticsResultStatsV1", "inherit", "empty"),
    "retry": (None, "inherit", "keep"),
    "failure": ("DataProviderError", "inherit", "append"),
}


def uuid_like(*parts: Column) -> Column:
    """A UUID-shaped id derived from the given values."""
    h = F.sha2(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def header(
    kind: str,
    parent_event_id: Column,
    parent_tracking_id: Column,
    parent_origin: Column,
    source: Column,
    provider: Column,
    row_key: Column,
    now: Column,
    data_type: Column | None = None,
) -> Column:
    """The header struct of one output event of ``kind``."""
    type_name, tracking_rule, origin_rule = LINEAGE[kind]
    dtype = data_type if data_type is not None else F.lit(type_name)
    versions = F.create_map(*[F.lit(x) for kv in DATA_TYPE_VERSIONS.items() for x in kv])
    event_id = uuid_like(parent_event_id, F.lit(kind), row_key)
    tracking = (
        parent_tracking_id
        if tracking_rule == "inherit"
        else uuid_like(F.lit("tracking"), parent_event_id, F.lit(kind), row_key)
    )
    stamp = F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    mine = F.struct(source.alias("source"), provider.alias("provider"), stamp.alias("sourcedTimestamp"))
    empty = F.array().cast(ORIGIN_TYPE)
    inherited = F.coalesce(parent_origin.cast(ORIGIN_TYPE), empty)
    origin = {
        "empty": empty,
        "keep": inherited,
        "provider": F.array(mine),
        "append": F.array_append(inherited, mine),
    }[origin_rule]
    return F.struct(
        tracking.alias("trackingId"),
        stamp.alias("eventTimestamp"),
        event_id.alias("eventId"),
        origin.alias("origin"),
        dtype.alias("dataType"),
        F.try_element_at(versions, dtype).alias("version"),
    )


def to_envelope_json(header_col: Column, data: Column) -> Column:
    """Compact JSON ``{"header", "data"}`` with explicit nulls."""
    return F.to_json(
        F.struct(header_col.alias("header"), data.alias("data")), {"ignoreNullFields": "false"}
    )


def publish_records(df: DataFrame, topic: Column, key: Column, header_col: Column, data: Column) -> DataFrame:
    """Rows ready for a topic: ``topic, key, value``."""
    return df.select(
        topic.alias("topic"), key.alias("key"), to_envelope_json(header_col, data).alias("value")
    )


def write_topics(records: DataFrame, path: str) -> None:
    """Append published records as JSON files, one folder per topic.  A Kafka
    sink takes the same ``topic, key, value`` columns via
    ``records.write.format("kafka")``."""
    records.write.mode("append").partitionBy("topic").json(path)
