"""Jobs about single tokens, collections and month ends against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from tests.compare import data_dir, spark_rows
from tests.ledger_rows import UTC, ZERO, address, contract_record, frame, random_ledger, transfer_record
from tokenflow.functions.columns import instant
from tokenflow.operators import holdings as H
from tokenflow.operators.ledger import latest_ledger
from tokenflow.operators.month_ends import month_end_stats, month_spans
from tokenflow.plans import discovery, holdings
from tokenflow.streaming.job_tables import JobTables
from tokenflow.streaming.wallet_stats_stream import read_stats


def test_month_ends_equal_statistics_of_the_rows_until_then(spark):
    records = random_ledger(11, 500)
    sourced = dt.datetime(2024, 1, 1, tzinfo=UTC)
    contracts = frame(spark, "contracts", [contract_record(address("F"), "ERC20", sourced)])
    ledger = latest_ledger(frame(spark, "transfer_events", records), H.HOLDING_FIELDS)
    rows = H.wallet_rows(H.enrich_standard(ledger, H.contract_standards(contracts))).cache()
    times = [r["transaction_time"] for r in records if r["transaction_time"] is not None]
    first, last = (t.year * 12 + t.month - 1 for t in (min(times), max(times)))
    assert last > first
    got = month_end_stats(rows, first, last).cache()
    for month in range(first, last + 1):
        end = dt.datetime((month + 1) // 12, (month + 1) % 12 + 1, 1, tzinfo=UTC)
        until = rows.where(rows.transaction_time.isNull() | (rows.transaction_time < instant(end)))
        want = H.wallet_stats(H.wallet_summary(until, instant(end)))
        month_end = (end - dt.timedelta(days=1)).date()
        assert spark_rows(got.where(got.month_end == month_end).drop("month_end")) == spark_rows(want)


def test_periods_show_their_wallet_without_a_span_of_its_own(spark):
    """A history has one more span only for the months before it counts."""
    def day(month):
        return dt.datetime(2024, month, 5, tzinfo=UTC)

    a, b, nft = address("A"), address("B"), address("N")
    records = [
        transfer_record(1, day(1), a, a, nft, "1"),
        transfer_record(2, day(3), a, b, nft, "1"),
        transfer_record(3, day(2), a, b, nft, "2"),
        transfer_record(4, None, b, a, nft, "2"),
    ]
    sourced = dt.datetime(2024, 1, 1, tzinfo=UTC)
    standards = H.contract_standards(frame(spark, "contracts", [contract_record(nft, "ERC721", sourced)]))
    ledger = latest_ledger(frame(spark, "transfer_events", records), H.HOLDING_FIELDS)
    january = 2024 * 12
    spans = month_spans(H.wallet_rows(H.enrich_standard(ledger, standards)), january, january + 5)
    only_seen = spans.where("period IS NULL").select("address", "first_month", "last_month").collect()
    assert [tuple(r) for r in only_seen] == [(a, january, january + 1)]


def test_month_ends_without_any_time(spark):
    ledger = latest_ledger(frame(spark, "transfer_events", []), H.HOLDING_FIELDS)
    rows = H.wallet_rows(H.enrich_standard(ledger, H.contract_standards(frame(spark, "contracts", []))))
    assert month_end_stats(rows, 0, -1).count() == 0


def test_months_are_those_of_the_whole_ledger(spark, tmp_path):
    """A burn that no wallet sees adds months; a replaced record and one without a key do not."""
    def day(month):
        return dt.datetime(2024, month, 5, tzinfo=UTC)

    a, nft = address("A"), address("N")
    later = dt.datetime(2024, 7, 1, tzinfo=UTC)
    records = [
        transfer_record(1, day(1), ZERO, a, nft, "1"),
        transfer_record(1, day(3), ZERO, a, nft, "1", event_ts=later, event_id="newer"),
        transfer_record(2, None, ZERO, a, nft, "2"),
        transfer_record(3, day(5), ZERO, None, nft, "3"),
        transfer_record(4, day(9), ZERO, a, nft, "4") | {"transaction_hash": None},
    ]
    frame(spark, "contracts", []).write.parquet(str(tmp_path / "contracts.parquet"))
    frame(spark, "transfer_events", records).write.parquet(str(tmp_path / "transfer_events.parquet"))
    got = holdings.wallet_stats_as_of_history(spark, str(tmp_path)).select("month_end", "address", "tokens")
    ends = [dt.date(2024, 3, 31), dt.date(2024, 4, 30), dt.date(2024, 5, 31)]
    assert sorted(tuple(r) for r in got.collect()) == [(end, a, 2) for end in ends]


def test_new_contract_statistics_and_follow_ups(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "jobs")
    got = discovery.new_contract_stats(spark, folder, root=root)
    tables = JobTables(spark, root)
    assert spark_rows(read_stats(spark, root)) == spark_rows(got)
    resolved = tables.read("contracts")
    assert resolved.count() > 0 and got.count() > 0
    # Wallets whose new contracts are not fungible keep the statistics they had.
    before = holdings.wallet_stats(spark, folder)
    fungible = resolved.where("token_standard = 'ERC20'").count()
    changed = got.exceptAll(before.join(got.select("address"), "address", "left_semi")).count()
    assert (changed > 0) == (fungible > 0)


def test_discovered_wallets_leave_ledger_rows_and_requests(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "jobs")
    got = discovery.discovered_wallet_ledger(spark, folder, root=root)
    tables = JobTables(spark, root)
    key = ["transaction_hash", "transaction_offset", "log_offset"]
    assert spark_rows(tables.read("ledger").select(*got.columns)) == spark_rows(got)
    assert got.count() == got.select(*key).distinct().count() > 0
    assert tables.read("cursors").count() > 0 and tables.read("requests").count() > 0
