"""Normalisers: provider JSON pages to flat, typed rows.

Every path is read by name from the parsed body; a missing or wrongly typed
value is null and the row survives.  Arrays are flattened with ``explode`` /
``posexplode`` so one page becomes many rows inside the same task: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenflow.functions.columns import iso_instant, json_path, json_type_of, json_value
from tokenflow.functions.constants import (
    PAYMENT_TOKEN_DECIMALS,
    PAYMENT_TOKEN_SYMBOL,
    TRANSFER_CHAIN,
    TRANSFER_EVENT_TYPE,
    TRANSFER_QUANTITY,
    ZERO_ADDRESS,
)
from tokenflow.functions.hexnum import hex_to_decimal
from tokenflow.schemas import (
    MARKETPLACE_EVENT,
    TRANSACTION_PAGE,
    TRANSFER_FIELD_NAMES,
)

_ITEMS_TYPE = TRANSACTION_PAGE.split("items: ", 1)[1].rsplit(", pagination:", 1)[0]


def _first_param(params: Column, name: str) -> Column:
    matches = F.filter(params, lambda p: p["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(1))["value"]


def transfer_logs(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per decoded ``Transfer`` log of wallet transaction pages.

    ``pages`` carries ``subject``, ``page`` and the parsed body ``doc``; the
    page columns named in ``carry`` are passed through to every row.  Item
    fields (hash, offset, value) come from the transaction, the rest from the
    log; sender and recipient are the first decoded params named ``from`` and
    ``to``; the token id is the last raw topic read as hex.
    """
    items = json_path(F.col("doc"), "$.data.items", _ITEMS_TYPE)
    tx = pages.select("subject", "page", *carry, F.explode(items).alias("item"))
    logs = tx.select(
        "subject",
        "page",
        *carry,
        F.col("item.tx_hash").alias("transaction_hash"),
        F.col("item.tx_offset").alias("transaction_offset"),
        F.col("item.value").alias("total_price"),
        F.explode("item.log_events").alias("log"),
    ).where(F.col("log.decoded.name") == "Transfer")
    params = F.col("log.decoded.params")
    return logs.select(
        "subject",
        "page",
        *carry,
        "transaction_hash",
        "transaction_offset",
        F.col("log.log_offset").alias("log_offset"),
        F.col("log.block_height").alias("block_height"),
        iso_instant(F.col("log.block_signed_at")).alias("transaction_time"),
        F.lit(TRANSFER_CHAIN).alias("chain"),
        F.lit(TRANSFER_EVENT_TYPE).alias("event_type"),
        _first_param(params, "from").alias("from_address"),
        _first_param(params, "to").alias("to_address"),
        F.col("log.sender_address").alias("contract_address"),
        F.col("log.sender_name").alias("contract_name"),
        F.col("log.sender_contract_ticker_symbol").alias("contract_symbol"),
        F.lit(None).cast("string").alias("token_type"),
        hex_to_decimal(F.try_element_at(F.col("log.raw_log_topics"), F.lit(-1))).alias("token_id"),
        F.lit(TRANSFER_QUANTITY).cast("long").alias("quantity"),
        F.lit(PAYMENT_TOKEN_SYMBOL).alias("payment_token_symbol"),
        F.lit(PAYMENT_TOKEN_DECIMALS).cast("int").alias("payment_token_decimals"),
        "total_price",
    )


def wallet_log_filter(transfers: DataFrame, wallet: str | None = None) -> DataFrame:
    """Keep transfers that involve ``wallet`` (or, without one, the page's own
    wallet ``subject``), compared case-sensitively."""
    target = F.lit(wallet) if wallet is not None else F.col("subject")
    return transfers.where((F.col("from_address") == target) | (F.col("to_address") == target))


_INTEGER_TEXT = r"^-?[0-9]+$"


def marketplace_events(pages: DataFrame) -> DataFrame:
    """One row per marketplace event of collection event pages.

    ``successful`` becomes a ``sale`` from seller to winner, ``transfer`` a
    ``transfer`` between the accounts, anything else ``unknown`` with no parties
    (kept).  ``position`` is the event's 0-based index in its page.
    """
    events = json_path(F.col("doc"), "$.asset_events", f"array<{MARKETPLACE_EVENT}>")
    rows = pages.select(
        F.col("subject").alias("slug"), "page", F.posexplode(events).alias("position", "e")
    )
    kind = F.col("e.event_type")
    is_sale = kind == "successful"
    is_transfer = kind == "transfer"
    quantity = F.col("e.quantity")
    return rows.select(
        "slug",
        "page",
        F.col("position").cast("int").alias("position"),
        F.when(is_sale, F.lit("sale")).when(is_transfer, F.lit("transfer")).otherwise(F.lit("unknown")).alias(
            "event_type"
        ),
        F.col("e.transaction.transaction_hash").alias("transaction_hash"),
        iso_instant(F.col("e.event_timestamp")).alias("transaction_time"),
        F.when(is_sale, F.col("e.seller.address")).when(is_transfer, F.col("e.from_account.address")).alias(
            "from_address"
        ),
        F.when(is_sale, F.col("e.winner_account.address"))
        .when(is_transfer, F.col("e.to_account.address"))
        .alias("to_address"),
        F.col("e.asset.asset_contract.address").alias("contract_address"),
        F.col("e.asset.asset_contract.name").alias("contract_name"),
        F.col("e.asset.asset_contract.symbol").alias("contract_symbol"),
        F.col("e.asset.token_id").alias("token_id"),
        F.when(quantity.rlike(_INTEGER_TEXT), quantity.try_cast("long")).alias("quantity"),
        F.col("e.payment_token.symbol").alias("payment_token_symbol"),
        F.col("e.payment_token.decimals").alias("payment_token_decimals"),
        F.col("e.total_price").alias("total_price"),
    )


def counterparties(events: DataFrame) -> DataFrame:
    """Recipient (ordinal 0) then sender (ordinal 1) of each event, without
    absent or zero addresses."""
    parties = F.array(
        F.struct(F.lit(0).alias("ordinal"), F.col("to_address").alias("address")),
        F.struct(F.lit(1).alias("ordinal"), F.col("from_address").alias("address")),
    )
    return (
        events.select("slug", "page", "position", F.explode(parties).alias("p"))
        .select("slug", "page", "position", "p.ordinal", "p.address")
        .where(F.col("address").isNotNull() & (F.col("address") != F.lit(ZERO_ADDRESS)))
    )


def contract_metadata(pages: DataFrame) -> DataFrame:
    """Nine contract fields from contract metadata responses.

    Name, slug and URL come from the nested collection, the creation time from
    the top level; ``sourced`` is when the response was fetched.  A field that
    is not JSON text is null.
    """

    def text(path: str) -> Column:
        return json_value(F.col("doc"), path, "string")

    return pages.select(
        "subject",
        text("$.address").alias("address"),
        text("$.collection.name").alias("name"),
        text("$.collection.slug").alias("slug"),
        text("$.collection.external_url").alias("url"),
        iso_instant(text("$.created_date")).alias("created"),
        text("$.asset_contract_type").alias("contract_type"),
        text("$.schema_name").alias("token_standard"),
        text("$.symbol").alias("symbol"),
        F.col("fetched_at").alias("sourced"),
    )


def address_types(abi_pages: DataFrame) -> DataFrame:
    """Classify addresses from ABI responses: status "1" is a contract, another
    string an external wallet, anything else unknown."""
    status_is_string = json_type_of(F.col("doc"), "$.status") == "STRING"
    status = json_path(F.col("doc"), "$.status", "string")
    kind = (
        F.when(status_is_string & (status == "1"), F.lit("contract"))
        .when(status_is_string, F.lit("external"))
        .otherwise(F.lit("unknown"))
    )
    return abi_pages.select(
        F.col("subject").alias("address"), kind.alias("address_type"), F.col("fetched_at").alias("classified_at")
    )


TRANSFER_ROW_COLUMNS = ["subject", "page"] + TRANSFER_FIELD_NAMES
