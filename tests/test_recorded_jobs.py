"""What jobs leave behind beside their rows: read back, also after a second run."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.compare import data_dir, spark_rows
from tokenflow.plans import backfill, recorded
from tokenflow.schemas import TABLES
from tokenflow.streaming.job_tables import JobTables

NOW = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
WALLET, SELLER = "0x" + "a1" * 20, "0x" + "b2" * 20
SYNCED, FOUND, COIN = "0x" + "c1" * 20, "0x" + "c2" * 20, "0x" + "c3" * 20


@pytest.mark.parametrize(
    "job, tables",
    [
        ("event_stream_scan", ["dead_letters"]),
        ("cdc_transfer_scan", ["dead_letters"]),
        ("ledger_record_validate", ["dead_letters"]),
        ("unknown_contract_discovery", ["dead_letters", "requests"]),
        ("page_cursor_log", ["cursors"]),
        ("request_dedup", ["request_log"]),
        ("contract_sync", ["contracts", "requests"]),
        ("contract_resolve", ["dead_letters"]),
        ("wallet_ledger_ingest", ["ledger", "cursors", "requests"]),
    ],
)
def test_second_run_changes_nothing(spark, tmp_path, job, tables):
    root = str(tmp_path / "tables")
    seen = []
    for _ in range(2):
        rows = spark_rows(getattr(recorded, job)(spark, data_dir("odd"), root=root))
        kept = {name: spark_rows(JobTables(spark, root).read(name)) for name in tables}
        seen.append((rows, kept))
    assert seen[0] == seen[1]
    assert any(rows for _, rows in seen[0][1].values())


def test_records_without_a_key_become_dead_letters(spark, tmp_path):
    root = str(tmp_path / "tables")
    checked = recorded.ledger_record_validate(spark, data_dir("odd"), root=root)
    bad = {r["event_id"]: r["reason"] for r in checked.where("reason is not null").collect()}
    letters = JobTables(spark, root).read("dead_letters").collect()
    assert bad and {r["value"]: r["reason"] for r in letters} == bad


def log(token, sender, recipient, contract, when, offset):
    topics = ["0x0", sender, recipient, "0x" + f"{token:x}".zfill(64)]
    params = [{"name": "from", "value": sender}, {"name": "to", "value": recipient}]
    return {
        "block_signed_at": when,
        "block_height": 1,
        "log_offset": offset,
        "raw_log_topics": topics,
        "sender_address": contract,
        "sender_name": "made up",
        "sender_contract_ticker_symbol": "M",
        "decoded": {"name": "Transfer", "params": params},
    }


def transactions(page, logs, more):
    item = {"tx_hash": f"0xpage{page}", "tx_offset": 0, "value": "1", "successful": True, "log_events": logs}
    return {"data": {"items": [item], "pagination": {"has_more": more, "page_number": page}}}


def landed_tables(folder, spark):
    """Made-up responses: one synced collection, one wallet with three pages."""
    zero = "0x" + "0" * 40
    contract = {"address": None, "schema_name": "ERC721", "collection": {"slug": "cats", "name": "Cats"}}
    sale = {
        "event_type": "successful",
        "event_timestamp": "2024-01-05T00:00:00",
        "seller": {"address": SELLER},
        "winner_account": {"address": WALLET},
    }
    bodies = [
        ("contract", SYNCED, "", contract),
        ("contract", COIN, "", {"address": COIN, "schema_name": "ERC20", "symbol": "COIN"}),
        ("events", "cats", "", {"next": None, "asset_events": [sale]}),
        ("abi", WALLET, "", {"status": "0", "message": "no", "result": ""}),
        ("transactions", WALLET, "0", transactions(0, [log(1, zero, WALLET, SYNCED, "2024-01-01T00:00:00Z", 1)], True)),
        ("transactions", WALLET, "1", transactions(1, [log(9, SELLER, WALLET, COIN, "2024-01-02T00:00:00Z", 1)], True)),
        ("transactions", WALLET, "2", transactions(2, [log(2, SELLER, WALLET, FOUND, "2024-01-03T00:00:00Z", 1)], False)),
    ]
    fields = TABLES["responses"].fieldNames()
    for name in ("transfer_events", "contracts", "responses", "topic_records", "page_cursors", "request_log", "contract_seeds"):
        rows = []
        if name == "responses":
            for endpoint, subject, page, body in bodies:
                row = {"endpoint": endpoint, "subject": subject, "page": page, "fetched_at": NOW, "status_code": 200,
                       "error_kind": None, "url": "u", "body": json.dumps(body)}
                rows.append(tuple(row[f] for f in fields))
        if name == "contract_seeds":
            rows = [(SYNCED, True, NOW)]
        spark.createDataFrame(rows, TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_backfill_follows_every_page_and_resolves_new_contracts(spark, tmp_path):
    """The coin is fungible, which only its metadata tells; the third page holds a token too."""
    folder = str(tmp_path / "landed")
    landed_tables(folder, spark)
    root = str(tmp_path / "run")
    stats = {r["address"]: r for r in backfill.collection_backfill(spark, folder, "2024-01-11 00:00:00", root).collect()}
    mine = stats[WALLET]
    assert (mine["tokens"], mine["mints"], mine["transactions"]) == (2, 1, 2)
    assert mine["asset_contracts"] == [SYNCED, FOUND]
    assert (mine["hold_time_min"], mine["hold_time_max"]) == (8, 10)
    asked = {r["key"] for r in JobTables(spark, root).read("requests").where("topic = 'asset_contract_request'").collect()}
    assert asked == {FOUND}


def test_backfill_stores_each_transfer_once(spark, tmp_path):
    """Landed and fetched transfers are merged before they are written; a ledger that
    was stored before is merged with them."""
    folder = data_dir("sf0.001")
    root, later = str(tmp_path / "run"), str(tmp_path / "later")
    stats = spark_rows(backfill.collection_backfill(spark, folder, root=root))
    ledger = JobTables(spark, root).table("ledger")
    assert ledger.raw().count() == ledger.read().count() > 0
    assert not os.path.exists(os.path.join(root, "merged_ledger"))

    JobTables(spark, later).write("ledger", ledger.read(), "earlier")
    assert spark_rows(backfill.collection_backfill(spark, folder, root=later)) == stats
