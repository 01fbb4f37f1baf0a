"""Provider pages to rows: golden cases of the shapes the providers send.

All addresses, hashes and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tokenflow.functions.columns import json_doc
from tokenflow.operators import normalize as N
from tokenflow.sources.changes import changed_addresses

WALLET = "0x" + "ab" * 20
OTHER = "0x" + "cd" * 20
CONTRACT = "0x" + "ef" * 20
ZERO = "0x" + "0" * 40
FETCHED = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def pages(spark, subject, page, body):
    df = spark.createDataFrame([(subject, page, json.dumps(body), FETCHED)],
                               "subject string, page string, body string, fetched_at timestamp")
    return df.withColumn("doc", json_doc(F.col("body")))


def log(name, offset, topics, params, signed_at="2024-01-02T03:04:05Z"):
    return {
        "block_signed_at": signed_at, "block_height": 17000000, "log_offset": offset,
        "raw_log_topics": topics, "sender_address": CONTRACT, "sender_name": "Cats",
        "sender_contract_ticker_symbol": "CAT",
        "decoded": None if name is None else {"name": name, "params": params},
    }


def transfer_params(frm, to):
    return [{"name": "from", "value": frm}, {"name": "to", "value": to}, {"name": "tokenId", "value": "1256"}]


def wallet_page(items, has_more=True, page_number=0):
    return {"data": {"address": WALLET, "updated_at": "2024-05-01T00:00:00Z", "items": items,
                     "pagination": {"has_more": has_more, "page_number": page_number}}}


def test_one_transfer_out_of_three_logs(spark):
    topic_id = "0x" + "0" * 61 + "4e8"
    item = {"tx_hash": "0x" + "12" * 32, "tx_offset": 7, "value": "1500000000000000000", "successful": True,
            "log_events": [
                log("OrdersMatched", 54, ["0xsig"], []),
                log("Transfer", 55, ["0xsig", WALLET, OTHER, topic_id], transfer_params(WALLET, OTHER)),
                log("Approval", 56, ["0xsig", WALLET, OTHER], transfer_params(WALLET, OTHER)),
            ]}
    rows = N.transfer_logs(pages(spark, WALLET, "0", wallet_page([item]))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.transaction_hash, r.transaction_offset, r.log_offset, r.total_price) == (
        "0x" + "12" * 32, 7, 55, "1500000000000000000")
    assert (r.from_address, r.to_address, r.contract_address, r.contract_name, r.contract_symbol) == (
        WALLET, OTHER, CONTRACT, "Cats", "CAT")
    assert (r.token_id, r.block_height, r.chain, r.event_type, r.quantity) == ("1256", 17000000, "ethereum", "transfer", 1)
    assert (r.payment_token_symbol, r.payment_token_decimals, r.token_type) == ("eth", 18, None)
    assert r.transaction_time == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_token_ids_and_log_filters(spark):
    big = "f" * 64
    items = [{"tx_hash": "0xaa", "tx_offset": 1, "value": "0", "log_events": [
        log("Transfer", 1, ["0xsig", WALLET, OTHER, "xyz"], transfer_params(WALLET, OTHER)),
        log("Transfer", 2, ["0xsig", WALLET, OTHER, big], transfer_params(WALLET, OTHER), signed_at=None),
        log("Transfer", 3, [], transfer_params(OTHER, WALLET.upper())),
        log("TransferSingle", 4, ["0xsig"], transfer_params(WALLET, OTHER)),
        log(None, 5, ["0xsig"], []),
        log("Transfer", 6, ["0xsig", "0x1", "0x2", "0x10"], transfer_params("0x" + "99" * 20, OTHER)),
    ]}]
    rows = {r.log_offset: r for r in N.transfer_logs(pages(spark, WALLET, "3", wallet_page(items))).collect()}
    assert set(rows) == {1, 2, 3, 6}
    assert rows[1].token_id is None
    assert rows[2].token_id == str(int(big, 16)) and rows[2].transaction_time is None
    assert rows[3].token_id is None
    kept = N.wallet_log_filter(N.transfer_logs(pages(spark, WALLET, "3", wallet_page(items)))).collect()
    # Case matters: the upper-case recipient is another wallet.
    assert {r.log_offset for r in kept} == {1, 2}


def test_marketplace_transfer_and_sale_share_a_hash(spark):
    common = {"transaction": {"transaction_hash": "0x77"},
              "asset": {"token_id": "42", "asset_contract": {"address": CONTRACT, "name": "Cats", "symbol": "CAT",
                                                            "schema_name": "ERC721"}}}
    events = [
        dict(common, event_type="transfer", event_timestamp="2024-02-03T04:05:06", quantity="1",
             total_price=None, payment_token=None, from_account={"address": ZERO}, to_account={"address": WALLET}),
        dict(common, event_type="successful", event_timestamp="2024-02-03T04:05:06.123456", quantity=" 1",
             total_price="2500000000000000000", payment_token={"symbol": "ETH", "decimals": 18},
             seller={"address": WALLET}, winner_account={"address": OTHER}),
        dict(common, event_type="bid_entered", event_timestamp="2024-02-03", quantity="1.5"),
    ]
    rows = N.marketplace_events(pages(spark, "cats", "", {"next": "c2", "asset_events": events})).collect()
    by_pos = {r.position: r for r in rows}
    t, s, u = by_pos[0], by_pos[1], by_pos[2]
    assert (t.event_type, t.from_address, t.to_address, t.quantity) == ("transfer", ZERO, WALLET, 1)
    assert (t.payment_token_symbol, t.payment_token_decimals, t.total_price) == (None, None, None)
    assert (s.event_type, s.from_address, s.to_address, s.quantity) == ("sale", WALLET, OTHER, None)
    assert (s.payment_token_symbol, s.payment_token_decimals, s.total_price) == ("ETH", 18, "2500000000000000000")
    assert s.transaction_time == dt.datetime(2024, 2, 3, 4, 5, 6, 123456)
    assert (u.event_type, u.from_address, u.to_address, u.transaction_time, u.quantity) == (
        "unknown", None, None, None, None)
    assert t.transaction_hash == s.transaction_hash == "0x77"
    parties = N.counterparties(N.marketplace_events(
        pages(spark, "cats", "", {"next": "c2", "asset_events": events}))).collect()
    assert sorted((p.position, p.ordinal, p.address) for p in parties) == [(0, 0, WALLET), (1, 0, OTHER), (1, 1, WALLET)]


def test_contract_metadata_uses_collection_fields(spark):
    body = {"address": CONTRACT, "asset_contract_type": "non-fungible", "created_date": "2021-04-22T23:14:03.967981",
            "name": "Top-level name, never used", "schema_name": "ERC721", "symbol": "CAT",
            "collection": {"slug": "cats", "name": "Cats", "external_url": None, "created_date": "2019-01-01T00:00:00"}}
    r = N.contract_metadata(pages(spark, CONTRACT, "", body)).first()
    assert (r.address, r.name, r.slug, r.url, r.contract_type, r.token_standard, r.symbol) == (
        CONTRACT, "Cats", "cats", None, "non-fungible", "ERC721", "CAT")
    assert r.created == dt.datetime(2021, 4, 22, 23, 14, 3, 967981)
    assert r.sourced == FETCHED.replace(tzinfo=None)


def test_change_event_gives_sender_then_recipient(spark):
    after = {"_id": "x", "key": "k", "data": {"transactionHash": "0x1", "transactionOffset": 1, "logOffset": 2,
             "transactionTime": {"$date": 1700000000000}, "fromAddress": WALLET, "toAddress": OTHER,
             "assetContractAddress": CONTRACT, "tokenId": "5"}, "createdAt": {"$date": 1700000000000}}
    no_sender = {"data": {"toAddress": OTHER}}
    rows = [("k1", (json.dumps(after), "c", 1)), ("k2", (None, "d", 2)), ("k3", ('{"data": {"fromAdd', "u", 3)),
            ("k4", (json.dumps(no_sender), "u", 4))]
    changes = spark.createDataFrame(rows, "key string, payload struct<after: string, op: string, ts_ms: bigint>")
    got = sorted((r.change_key, r.role, r.address) for r in changed_addresses(changes).collect())
    assert got == [("k1", "from", WALLET), ("k1", "to", OTHER), ("k4", "to", OTHER)]


def test_sale_volume_sums_prices_exactly(spark):
    from tokenflow.plans.provider import sale_volume

    big = "123456789012345678901234"  # beyond 64 bits

    def sale(ts, price, token="ETH"):
        return {"event_type": "successful", "event_timestamp": ts, "quantity": "1", "total_price": price,
                "payment_token": {"symbol": token, "decimals": 18},
                "seller": {"address": WALLET}, "winner_account": {"address": OTHER}}
    events = [sale("2024-02-03T01:00:00", big), sale("2024-02-03T23:59:59", big),
              sale("2024-02-03T05:00:00", "9" + "0" * 60),
              sale("2024-02-03T12:00:00", "1.5"), sale("2024-02-04T00:00:00", "7"),
              sale("2024-02-03T12:00:00", "5", token="USDC"),
              {"event_type": "transfer", "event_timestamp": "2024-02-03T01:00:00", "total_price": "9"}]
    rows = sale_volume(N.marketplace_events(pages(spark, "cats", "", {"asset_events": events}))).collect()
    got = {(r.day.isoformat(), r.payment_token_symbol): (r.sales, r.priced_sales, r.volume) for r in rows}
    assert got == {
        ("2024-02-03", "ETH"): (4, 3, str(int(big) * 2 + 9 * 10**60)),
        ("2024-02-04", "ETH"): (1, 1, "7"),
        ("2024-02-03", "USDC"): (1, 1, "5"),
    }
