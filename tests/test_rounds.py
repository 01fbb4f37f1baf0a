"""Requests worked through in rounds, and served by later runs once their pages have landed."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tokenflow.functions.constants import TOPIC_ADDRESS_REQUEST, TOPIC_CONTRACT_REQUEST, TOPIC_EVENT_REQUEST
from tokenflow.plans.rounds import request_rounds
from tokenflow.schemas import TABLES
from tokenflow.sources.topics import requests
from tokenflow.streaming.job_tables import JobTables

NOW = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
CATS, FOUND, KNOWN = ("0x" + pair * 20 for pair in ("c1", "c2", "c3"))
BUYER, SELLER = "0x" + "a1" * 20, "0x" + "b2" * 20


def envelope(data, track="track"):
    return json.dumps({"header": {"trackingId": track, "eventId": "e", "origin": [], "dataType": "T"}, "data": data})


def wallet_page(number, more, contracts):
    logs = [
        {"log_offset": i, "raw_log_topics": ["0x0", SELLER, BUYER, "0x" + "1".zfill(64)], "sender_address": c,
         "decoded": {"name": "Transfer", "params": [{"name": "from", "value": SELLER}, {"name": "to", "value": BUYER}]}}
        for i, c in enumerate(contracts)
    ]
    items = [{"tx_hash": f"0x{number}", "tx_offset": 0, "value": "1", "log_events": logs}]
    return {"data": {"items": items, "pagination": {"has_more": more, "page_number": number}}}


SALE = {"event_type": "successful", "seller": {"address": SELLER}, "winner_account": {"address": BUYER}}
# Made-up responses: endpoint, subject, page, status, body.
LANDED = [
    ("contract", CATS, "", 200, {"collection": {"slug": "cats"}}),
    ("events", "cats", "", 200, {"next": "n1", "asset_events": [SALE]}),
    ("events", "cats", "n1", 503, None),
    ("events", "dogs", "d7", 500, None),
    ("abi", BUYER, "", 200, {"status": "0"}),
    ("abi", SELLER, "", 200, {"status": "1"}),
    ("transactions", BUYER, "0", 200, wallet_page(0, True, [FOUND, KNOWN])),
    ("transactions", SELLER, "0", 404, None),
]
# Made-up requests: topic, key, data.
ASKED = [
    (TOPIC_CONTRACT_REQUEST, CATS, {"address": CATS, "attempt": 1, "startSync": True}),
    (TOPIC_EVENT_REQUEST, CATS, {"address": CATS, "marketSlug": "dogs", "nextPage": "d7", "attempt": 9}),
    (TOPIC_ADDRESS_REQUEST, SELLER, {"address": SELLER, "chain": "ethereum", "nextPage": None, "attempt": 2}),
]


@pytest.fixture
def run(spark, tmp_path):
    """Runs the job over ``landed`` responses; all runs of a test keep their requests in one folder."""
    folders = iter(range(9))

    def once(landed):
        folder = str(tmp_path / str(next(folders)))
        rows = {
            "responses": [
                {"endpoint": e, "subject": s, "page": p, "status_code": status, "fetched_at": NOW + dt.timedelta(minutes=at),
                 "url": "https://provider.example/x?key=made-up", "body": json.dumps(b) if b else None}
                for at, (e, s, p, status, b) in enumerate(landed)
            ],
            "topic_records": [
                {"topic": topic, "partition": 0, "offset": i, "key": key, "value": envelope(data, f"track{i}"), "arrived_at": NOW}
                for i, (topic, key, data) in enumerate(ASKED)
            ],
            "contracts": [{"address": KNOWN, "sourced": NOW}],
        }
        for name, some in rows.items():
            fields = TABLES[name].fieldNames()
            table = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in some], TABLES[name])
            table.write.parquet(f"{folder}/{name}.parquet")
        found = request_rounds(spark, folder, "2024-02-01 00:00:00", str(tmp_path / "kept")).collect()
        return {(r["endpoint"], r["subject"], r["page"]): (r["round"], r["state"], r["attempt"]) for r in found}

    return once


def test_rounds_over_three_runs(spark, tmp_path, run):
    first = {
        ("contract", CATS, ""): (1, "ok", 1),
        ("events", "dogs", "d7"): (1, "retry", 9),
        ("transactions", SELLER, "0"): (1, "dead_letter", 2),
        ("events", "cats", ""): (2, "ok", 1),
        ("events", "cats", "n1"): (3, "retry", 1),
        ("transactions", BUYER, "0"): (3, "ok", 1),
        ("transactions", BUYER, "1"): (4, "pending", 1),
        ("contract", FOUND, ""): (4, "pending", 1),
    }
    assert run(LANDED) == first

    tables = JobTables(spark, str(tmp_path / "kept"))
    kept = tables.waiting_records()
    events = {r["slug"]: r for r in requests(kept, TOPIC_EVENT_REQUEST).collect()}
    assert {s: (r["next_page"], r["attempt"], r["key"], r["address"]) for s, r in events.items()} == {
        "dogs": ("d7", 10, CATS, CATS),
        "cats": ("n1", 2, CATS, CATS),
    }
    assert (events["dogs"]["tracking_id"], events["cats"]["tracking_id"]) == ("track1", "track0")
    wallets = [(r["address"], r["next_page"], r["attempt"]) for r in requests(kept, TOPIC_ADDRESS_REQUEST).collect()]
    assert wallets == [(BUYER, "1", 1)]
    letters = [(r["reason"], json.loads(r["value"])["data"]["address"]) for r in tables.read("dead_letters").collect()]
    assert letters == [("httpClientError", SELLER)]

    # Nothing new has landed: the open pages are asked for directly now, and no attempt is used up.
    open_pages = {page: (1, *rest) for page, (_, *rest) in first.items() if rest[0] in ("retry", "pending")}
    before = sorted(map(tuple, tables.read("requests").collect()))
    assert run(LANDED) == first | open_pages
    assert sorted(map(tuple, tables.read("requests").collect())) == before

    # The failed page of the cats lands, and so does the buyer's next page; the dogs fail for the last time.
    later = [("events", "cats", "n1", 200, {"next": None, "asset_events": []}), ("events", "dogs", "d7", 500, None),
             ("transactions", BUYER, "1", 200, wallet_page(1, False, []))]
    third = run([*LANDED, *later])
    assert third["events", "cats", "n1"] == (1, "ok", 2)
    assert third["events", "dogs", "d7"] == (1, "dead_letter", 10)
    assert third["transactions", BUYER, "1"] == (1, "ok", 1)
