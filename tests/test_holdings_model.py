"""Wallet statistics against a worked example and a plain-Python model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.ledger_rows import (
    UTC,
    ZERO,
    address,
    contract_record,
    frame,
    model_wallet_stats,
    random_ledger,
    transfer_record,
)
from tokenflow.functions.columns import instant
from tokenflow.operators import holdings as H
from tokenflow.operators.ledger import latest_ledger


def summary(spark, records, contracts, as_of):
    ledger = latest_ledger(frame(spark, "transfer_events", records), H.HOLDING_FIELDS)
    enriched = H.enrich_standard(ledger, H.contract_standards(frame(spark, "contracts", contracts)))
    return H.wallet_summary(H.wallet_rows(enriched), instant(as_of))


def jan(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


A, B = address("A"), address("B")
N, F_, U = address("N"), address("F"), address("U")


def worked_example():
    rows = [
        (jan(1), ZERO, A, N, "1"),
        (jan(11), A, B, N, "1"),
        (jan(21), B, A, N, "1"),
        (jan(5), A, B, N, "2"),
        (jan(6), A, A, N, "3"),
        (jan(7), B, A, F_, "500"),
        (jan(8), B, A, U, "9"),
        (jan(12), B, A, U, "9"),
        (jan(14, 23), B, A, N, "4"),
        (jan(15, 1), A, B, N, "4"),
    ]
    records = [transfer_record(i + 1, *r) for i, r in enumerate(rows)]
    sourced = dt.datetime(2024, 1, 1, tzinfo=UTC)
    contracts = [contract_record(N, "ERC721", sourced), contract_record(F_, "ERC20", sourced)]
    return records, contracts


def test_worked_example(spark):
    records, contracts = worked_example()
    got = {r["address"]: r for r in summary(spark, records, contracts, "2024-02-01T00:00:00Z").collect()}
    a, b = got[A], got[B]
    assert (a.hold_time_avg, a.hold_time_max, a.hold_time_min) == (6.25, 11, 0)
    assert (a.mints, a.transactions, a.tokens, a.asset_contracts) == (2, 5, 3, [N, U])
    assert (b.hold_time_avg, b.hold_time_max, b.hold_time_min) == (10.25, 27, 0)
    assert (b.mints, b.transactions, b.tokens, b.asset_contracts) == (0, 4, 1, [N])
    assert a.reject_reason is None and b.reject_reason is None
    assert ZERO not in got


def test_wallet_with_only_dropped_histories_gets_zeros(spark):
    sourced = dt.datetime(2024, 1, 1, tzinfo=UTC)
    records = [
        transfer_record(1, jan(3), A, A.upper().replace("0X", "0x"), N, "7"),
        transfer_record(2, jan(4), B, address("C"), F_, "8"),
    ]
    got = {
        r["address"]: r
        for r in summary(spark, records, [contract_record(F_, "ERC20", sourced)], "2024-02-01").collect()
    }
    assert set(got) == {A, A.upper().replace("0X", "0x"), B, address("C")}
    for row in got.values():
        assert (row.transactions, row.tokens, row.asset_contracts, row.hold_time_avg) == (0, 0, [], None)


def test_incomplete_history_names_the_reason(spark):
    records = [
        transfer_record(1, jan(9), B, A, None, "1"),
        transfer_record(2, jan(9), B, A, N, None),
        transfer_record(3, None, A, A, N, None),
        transfer_record(4, jan(2), B, address("C"), None, "5"),
    ]
    got = {r["address"]: r["reject_reason"] for r in summary(spark, records, [], "2024-02-01").collect()}
    # Equal first times: the missing token id wins.
    assert got[A] == "missing token id"
    assert got[B] == "missing contract address"
    assert got[address("C")] == "missing contract address"


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_random_ledgers_match_python_model(spark, seed):
    records = random_ledger(seed, 400)
    # Later redeliveries of some transfers with other values: the latest wins.
    for r in records[:40:3]:
        copy = dict(r, event_id=r["event_id"] + "x", event_timestamp=dt.datetime(2024, 7, 1, tzinfo=UTC))
        copy["to_address"] = address("B")
        records.append(copy)
    sourced = dt.datetime(2024, 1, 1, tzinfo=UTC)
    contracts = [
        contract_record(address("N"), "ERC721", sourced),
        contract_record(address("M"), "ERC1155", sourced),
        contract_record(address("F"), "ERC721", sourced),
        contract_record(address("F"), "ERC20", sourced + dt.timedelta(days=1)),
    ]
    as_of = dt.datetime(2024, 3, 15, tzinfo=UTC)
    latest = {}
    for r in records:
        key = (r["transaction_hash"], r["transaction_offset"], r["log_offset"])
        if key not in latest or (r["event_timestamp"], r["event_id"]) > (
            latest[key]["event_timestamp"],
            latest[key]["event_id"],
        ):
            latest[key] = r
    standards = {address("N"): "ERC721", address("M"): "ERC1155", address("F"): "ERC20"}
    want_stats, want_rejects, want_held = model_wallet_stats(list(latest.values()), standards, as_of)

    got_stats, got_rejects = {}, {}
    for r in summary(spark, records, contracts, as_of).collect():
        if r.reject_reason is not None:
            got_rejects[r.address] = r.reject_reason
        else:
            got_stats[r.address] = (
                None if r.hold_time_avg is None else round(r.hold_time_avg, 6),
                r.hold_time_max,
                r.hold_time_min,
                r.mints,
                r.transactions,
                r.tokens,
                tuple(r.asset_contracts),
                r.asset_contract_count,
            )
    assert got_rejects == want_rejects
    assert got_stats == want_stats


@pytest.mark.parametrize("seed", [5, 6])
def test_collection_holders_match_python_model(spark, seed):
    records = random_ledger(seed, 500)
    sourced = dt.datetime(2024, 1, 1, tzinfo=UTC)
    contracts = [contract_record(address("F"), "ERC20", sourced)]
    as_of = dt.datetime(2024, 3, 15, tzinfo=UTC)
    _, _, held = model_wallet_stats(records, {address("F"): "ERC20"}, as_of)
    want = {}
    for per_contract in held.values():
        for contract, tokens in per_contract.items():
            holders, total = want.get(contract, (0, 0))
            want[contract] = (holders + 1, total + tokens)
    ledger = latest_ledger(frame(spark, "transfer_events", records), H.HOLDING_FIELDS)
    enriched = H.enrich_standard(ledger, H.contract_standards(frame(spark, "contracts", contracts)))
    got = {
        r.contract_address: (r.holders, r.tokens)
        for r in H.collection_holders(H.wallet_rows(enriched), instant(as_of)).collect()
    }
    assert want and got == want


def test_history_pieces_do_not_change_the_order(spark):
    records = random_ledger(8, 600)
    ledger = latest_ledger(frame(spark, "transfer_events", records), H.HOLDING_FIELDS)
    rows = H.wallet_rows(H.enrich_standard(ledger, H.contract_standards(frame(spark, "contracts", []))))
    cols = H.HISTORY_KEY + ["transaction_hash", "seq", "sign", "first_from", "first_time", "first_name",
                            "kept", "next_sign", "next_time", "next_hash"]

    def ordered(piece_seconds):
        out = H.history_rows(rows, piece_seconds=piece_seconds).select(*cols).collect()
        return sorted((tuple(r) for r in out), key=repr)

    whole = ordered(None)  # one window per history
    assert ordered(10**9) == whole
    assert ordered(3600) == whole
    assert ordered(60) == whole
    assert ordered(7 * 86400) == whole


def test_one_long_history_is_spread_over_tasks(spark):
    start = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [
            ("0xa", "0xc", "1", "0xb", "0xa", start + dt.timedelta(minutes=20 * n), "name", f"0x{n:04d}", 0, 0)
            for n in range(900)
        ],
        "address string, contract_address string, token_id string, from_address string, to_address string,"
        " transaction_time timestamp, contract_name string, transaction_hash string,"
        " transaction_offset long, log_offset long",
    )
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        for seconds, least in ((None, 1), (H.PIECE_SECONDS, 6)):
            ordered = H.history_rows(rows, piece_seconds=seconds).withColumn("task", F.spark_partition_id())
            sizes = [r["count"] for r in ordered.groupBy("task").count().collect()]
            assert sum(sizes) == 900 and len(sizes) >= least
        assert max(sizes) < 400
    finally:
        spark.conf.set(coalesce, before)


def test_piecewise_wallet_stats_equal_one_window_per_history(spark):
    from tests.compare import data_dir, spark_rows
    from tokenflow.plans import holdings

    folder = data_dir("sf0.001")
    assert spark_rows(holdings.wallet_stats(spark, folder)) == spark_rows(
        holdings.wallet_stats(spark, folder, piece_seconds=None)
    )


def test_piecewise_history_jobs_equal_one_window_per_history(spark):
    from tests.compare import data_dir, spark_rows
    from tokenflow.plans import holdings

    folder = data_dir("odd")
    for job in (holdings.holding_periods, holdings.signed_movements, holdings.mint_origin,
                holdings.self_transfer_prune):
        assert spark_rows(job(spark, folder)) == spark_rows(job(spark, folder, piece_seconds=None)), job.__name__


def test_long_histories_in_pieces_equal_one_window_per_history(spark, monkeypatch):
    """With the limit at two rows, both ways of ordering take part in every job."""
    from tests.compare import data_dir, spark_rows
    from tokenflow.plans import holdings

    monkeypatch.setattr(H, "LONG_HISTORY", 2)
    for folder in (data_dir("odd"), data_dir("sf0.001")):
        for job in (holdings.wallet_stats, holdings.wallet_rejects, holdings.holding_periods,
                    holdings.signed_movements, holdings.mint_origin, holdings.self_transfer_prune):
            assert spark_rows(job(spark, folder)) == spark_rows(job(spark, folder, piece_seconds=None)), job.__name__
