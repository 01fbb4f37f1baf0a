"""The tables that jobs keep beside their results.

A job that ingests or routes records also leaves work and findings behind: rows
that nothing can be done with (dead letters), requests for the next run, page
cursors, logged requests, contracts and ledger rows.  All are keyed tables under
one root folder, so running a job again changes nothing that is already there.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.columns import instant, json_value
from tokenflow.functions.constants import (
    DATA_TYPE_VERSIONS,
    DEFAULT_AS_OF,
    TOPIC_ADDRESS_REQUEST,
    TOPIC_ANALYTICS_REQUEST,
    TOPIC_CONTRACT,
    TOPIC_CONTRACT_REQUEST,
    TOPIC_EVENT_REQUEST,
)
from tokenflow.operators.envelopes import ORIGIN_TYPE, to_envelope_json, uuid_like
from tokenflow.operators.ledger import KEY_COLUMNS, LEDGER_COLUMNS, RECORD_ORDER
from tokenflow.plans.ledger import CONTRACT_COLUMNS, CURSOR_COLUMNS, REQUEST_LOG_COLUMNS
from tokenflow.session import fresh_subdir
from tokenflow.streaming.keyed_table import KeyedTable

# Table name -> (key, order that picks the row to keep, columns).
LAYOUT = {
    "dead_letters": (["job", "record"], ["reason", "value"], ["job", "record", "reason", "value"]),
    "requests": (["topic", "request"], ["attempt", "value"], ["topic", "key", "request", "attempt", "value"]),
    "ledger": (KEY_COLUMNS, RECORD_ORDER, LEDGER_COLUMNS),
    "contracts": (["address"], ["sourced", "token_standard", "name", "slug"], CONTRACT_COLUMNS),
    "cursors": (["address", "source", "provider", "cursor"], ["created_at", "query"], CURSOR_COLUMNS),
    "request_log": (
        ["address", "chain", "source", "provider", "page"],
        ["created_at", "earliness"],
        [*REQUEST_LOG_COLUMNS, "earliness"],
    ),
}


# The type of data that events of each topic carry.
DATA_TYPES = {
    TOPIC_ADDRESS_REQUEST: "AddressRequest",
    TOPIC_EVENT_REQUEST: "AssetContractEventRequest",
    TOPIC_CONTRACT_REQUEST: "AssetContractRequest",
    TOPIC_ANALYTICS_REQUEST: "AnalyticsRequest",
    TOPIC_CONTRACT: "AssetContract",
}


class JobTables:
    """The keyed tables under ``root``, by default a fresh folder of the session.

    ``as_of`` is the time of the events that a job keeps for the next run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.now = instant(as_of)
        self.root = root or fresh_subdir(spark, "job-tables")

    def table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, os.path.join(self.root, name), *LAYOUT[name])

    def read(self, name: str) -> DataFrame:
        """One row per key; no rows if nothing was ever written to the table."""
        types = {"transaction_offset": "long", "log_offset": "long", "block_height": "long", "quantity": "long"}
        types |= {"payment_token_decimals": "int", "event_timestamp": "timestamp", "transaction_time": "timestamp"}
        types |= {"attempt": "int", "created": "timestamp", "sourced": "timestamp", "created_at": "timestamp", "earliness": "long"}
        schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in LAYOUT[name][2])
        return self.table(name).read(schema_of=self.spark.createDataFrame([], schema))

    def write(self, name: str, rows: DataFrame, job: str) -> None:
        """Merge rows into a table.  Of requests logged for the same time, the one stored first stays."""
        if name == "request_log":
            rows = rows.withColumn("earliness", F.lit(-time.time_ns()))
        self.table(name).merge_batch(rows, job)

    def dead_letters(self, job: str, rows: DataFrame, record: list[str], reason: Column, value: Column) -> None:
        """Keep rows that a job could not use: what they were, why, and their raw value."""
        key = F.to_json(F.struct(*record), {"ignoreNullFields": "false"})
        letters = rows.select(
            F.lit(job).alias("job"), key.alias("record"), reason.alias("reason"), value.cast("string").alias("value")
        )
        self.write("dead_letters", letters, job)

    def request(
        self,
        job: str,
        topic: str,
        rows: DataFrame,
        key: str,
        fields: dict[str, Column],
        tracking_id: Column | None = None,
        made_at: Column | None = None,
    ) -> None:
        """Keep new events for the next run: ``fields`` as data, with explicit nulls, under a new header.

        Without ``tracking_id``, or where it is null, an event starts a track of its own.
        ``made_at`` is the events' time, by default that of the job.
        """
        data = F.struct(*(c.alias(name) for name, c in fields.items()))
        own = F.to_json(data, {"ignoreNullFields": "false"})
        track = uuid_like(F.lit("tracking"), F.lit(topic), own)
        data_type = DATA_TYPES[topic]
        header = F.struct(
            (track if tracking_id is None else F.coalesce(tracking_id, track)).alias("trackingId"),
            F.date_format(self.now if made_at is None else made_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("eventTimestamp"),
            uuid_like(F.lit(job), F.lit(topic), own).alias("eventId"),
            F.array().cast(ORIGIN_TYPE).alias("origin"),
            F.lit(data_type).alias("dataType"),
            F.lit(DATA_TYPE_VERSIONS[data_type]).alias("version"),
        )
        self.keep_events(job, rows.select(F.lit(topic).alias("topic"), F.col(key).alias("key"), to_envelope_json(header, data).alias("value")))

    def keep_events(self, job: str, events: DataFrame) -> None:
        """Keep whole events, ``topic, key, value``, for the next run.

        Of events that differ only in their header and attempt, the one with the
        greatest attempt stays.
        """
        data = F.try_variant_get(F.try_parse_json("value"), "$.data", "map<string, variant>")
        request = F.to_json(F.map_filter(data, lambda name, _: name != "attempt"))
        attempt = F.try_variant_get(F.try_parse_json("value"), "$.data.attempt", "int")
        self.write("requests", events.withColumns({"request": request, "attempt": attempt}), job)

    def waiting_records(self) -> DataFrame:
        """The kept events as topic records, to be read like landed ones.

        They have not been on a topic yet: their partition is -1, their offset
        follows from their content, and they arrived when they were made.
        """
        made = json_value(F.try_parse_json("value"), "$.header.eventTimestamp", "string")
        return self.read("requests").select(
            "topic",
            F.lit(-1).alias("partition"),
            F.xxhash64("topic", "request").alias("offset"),
            "key",
            "value",
            made.try_cast("timestamp").alias("arrived_at"),
        )
