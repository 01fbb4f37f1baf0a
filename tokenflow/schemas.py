"""Explicit schemas of the landed tables and of the JSON the providers send.

Nothing is inferred: batch reads, streaming reads and the JSON extractors all
use these, so a job sees the same types whatever the data looks like.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROVIDER_FIELDS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("default_page", T.StringType()),
    ]
)

TRANSFER_COLUMNS = [
    ("transaction_hash", T.StringType()),
    ("transaction_offset", T.LongType()),
    ("log_offset", T.LongType()),
    ("block_height", T.LongType()),
    ("transaction_time", T.TimestampType()),
    ("chain", T.StringType()),
    ("event_type", T.StringType()),
    ("from_address", T.StringType()),
    ("to_address", T.StringType()),
    ("contract_address", T.StringType()),
    ("contract_name", T.StringType()),
    ("contract_symbol", T.StringType()),
    ("token_type", T.StringType()),
    ("token_id", T.StringType()),
    ("quantity", T.LongType()),
    ("payment_token_symbol", T.StringType()),
    ("payment_token_decimals", T.IntegerType()),
    ("total_price", T.StringType()),
]

TRANSFER_FIELD_NAMES = [name for name, _ in TRANSFER_COLUMNS]


def _struct(cols):
    return T.StructType([T.StructField(n, t) for n, t in cols])


TABLES: dict[str, T.StructType] = {
    "transfer_events": _struct(
        [
            ("event_id", T.StringType()),
            ("event_timestamp", T.TimestampType()),
            ("tracking_id", T.StringType()),
        ]
        + TRANSFER_COLUMNS
    ),
    "contracts": _struct(
        [
            ("address", T.StringType()),
            ("name", T.StringType()),
            ("slug", T.StringType()),
            ("url", T.StringType()),
            ("created", T.TimestampType()),
            ("contract_type", T.StringType()),
            ("token_standard", T.StringType()),
            ("symbol", T.StringType()),
            ("sourced", T.TimestampType()),
        ]
    ),
    "responses": _struct(
        [
            ("endpoint", T.StringType()),
            ("subject", T.StringType()),
            ("page", T.StringType()),
            ("fetched_at", T.TimestampType()),
            ("status_code", T.IntegerType()),
            ("error_kind", T.StringType()),
            ("url", T.StringType()),
            ("body", T.StringType()),
        ]
    ),
    "topic_records": _struct(
        [
            ("topic", T.StringType()),
            ("partition", T.IntegerType()),
            ("offset", T.LongType()),
            ("key", T.StringType()),
            ("value", T.StringType()),
            ("arrived_at", T.TimestampType()),
        ]
    ),
    "page_cursors": T.StructType(
        [
            T.StructField("address", T.StringType()),
            T.StructField("cursor", T.StringType()),
            T.StructField("query", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
            T.StructField("data_provider", PROVIDER_FIELDS),
        ]
    ),
    "request_log": _struct(
        [
            ("address", T.StringType()),
            ("chain", T.StringType()),
            ("source", T.StringType()),
            ("provider", T.StringType()),
            ("page", T.StringType()),
            ("created_at", T.TimestampType()),
            ("request", T.StringType()),
        ]
    ),
    "ledger_changes": T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField(
                "payload",
                _struct(
                    [("after", T.StringType()), ("op", T.StringType()), ("ts_ms", T.LongType())]
                ),
            ),
        ]
    ),
    "contract_seeds": _struct(
        [
            ("address", T.StringType()),
            ("start_sync", T.BooleanType()),
            ("submitted_at", T.TimestampType()),
        ]
    ),
}

# Body of a wallet transaction page, by the provider's wire names.
TRANSACTION_PAGE = (
    "struct<data: struct<address: string, "
    "items: array<struct<tx_hash: string, tx_offset: bigint, value: string, "
    "log_events: array<struct<block_signed_at: string, block_height: bigint, log_offset: bigint, "
    "raw_log_topics: array<string>, sender_address: string, sender_name: string, "
    "sender_contract_ticker_symbol: string, "
    "decoded: struct<name: string, params: array<struct<name: string, value: string>>>>>>>, "
    "pagination: struct<has_more: boolean, page_number: bigint>>>"
)

_ADDRESS = "struct<address: string>"

# One marketplace event of a collection's event page.
MARKETPLACE_EVENT = (
    "struct<event_type: string, event_timestamp: string, quantity: string, total_price: string, "
    "transaction: struct<transaction_hash: string>, "
    "asset: struct<token_id: string, asset_contract: struct<address: string, name: string, "
    "symbol: string, schema_name: string>>, "
    "payment_token: struct<symbol: string, decimals: int>, "
    f"from_account: {_ADDRESS}, to_account: {_ADDRESS}, seller: {_ADDRESS}, "
    f"winner_account: {_ADDRESS}>"
)

# Envelope header of a topic record.
ENVELOPE_HEADER = (
    "struct<trackingId: string, eventTimestamp: string, eventId: string, "
    "dataType: string, version: string>"
)

# A wallet (address) request.
ADDRESS_REQUEST = (
    "struct<address: string, chain: string, "
    "dataProvider: struct<source: string, provider: string, name: string, defaultPage: string>, "
    "nextPage: string, attempt: int>"
)

ASSET_CONTRACT_EVENT_REQUEST = (
    "struct<address: string, marketSlug: string, nextPage: string, attempt: int>"
)

ASSET_CONTRACT_REQUEST = "struct<address: string, attempt: int, startSync: boolean>"

ANALYTICS_REQUEST = "struct<address: string, assetContractAddress: string, tokenId: string>"

# Wallet statistics row.
WALLET_STATS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("hold_time_avg", T.DoubleType()),
        T.StructField("hold_time_max", T.IntegerType()),
        T.StructField("hold_time_min", T.IntegerType()),
        T.StructField("mints", T.IntegerType()),
        T.StructField("transactions", T.IntegerType()),
        T.StructField("tokens", T.IntegerType()),
        T.StructField("asset_contracts", T.ArrayType(T.StringType())),
        T.StructField("asset_contract_count", T.IntegerType()),
    ]
)
