"""Plan shapes that keep the jobs scalable: each table scanned once, filters
and projections at the scan, no cartesian product."""

from __future__ import annotations

import re

from tests.compare import data_dir
from tokenflow.operators.holdings import wallet_rows
from tokenflow.plans import holdings, provider, requests
from tokenflow.sources.tables import Tables


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan))


def test_wallet_stats_reads_each_table_once(spark):
    """Once for the wallet rows; the statistics then work on the checkpointed rows, and
    on one scan as well where the histories are not cut into pieces."""
    folder = data_dir("sf0.001")
    whole = executed_plan(holdings.wallet_stats(spark, folder, piece_seconds=None))
    rows = executed_plan(wallet_rows(holdings.holdings_ledger(Tables(spark, folder))))
    stats = executed_plan(holdings.wallet_stats(spark, folder))
    for plan, scans in ((whole, 1), (rows, 1), (stats, 0)):
        assert scans_of(plan, "transfer_events") == scans
        assert scans_of(plan, "contracts") == scans
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_request_jobs_read_the_topics_once(spark):
    folder = data_dir("sf0.001")
    for job in (requests.provider_page_scan, requests.ttl_gate):
        assert scans_of(executed_plan(job(spark, folder)), "topic_records") <= 1


def test_filters_and_projections_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    plan = executed_plan(provider.transfer_log_extract(spark, folder))
    assert "EqualTo(endpoint,transactions)" in plan
    scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*transfer_events\.parquet",
                     executed_plan(wallet_rows(holdings.holdings_ledger(Tables(spark, folder)))))
    read = {c.split("#")[0] for c in scan.group(1).split(",")}
    assert {"from_address", "to_address", "token_id"} <= read
    assert not read & {"tracking_id", "total_price", "chain", "quantity", "block_height"}


def test_single_months_are_not_shuffled(spark):
    """Spans of months are moved; the months made from them stay in their task."""
    plan = executed_plan(holdings.wallet_stats_as_of_history(spark, data_dir("sf0.001")))
    after, spans, _ = plan.partition("explode(sequence(")
    assert spans and "Exchange" not in after


def test_month_range_and_statistics_share_one_ledger(spark):
    """The transfer records are read and deduplicated once for both."""
    stats = holdings.wallet_stats_as_of_history(spark, data_dir("sf0.001"))
    stats.collect()
    assert "ReusedExchange [transaction_hash" in executed_plan(stats)


def test_month_ends_order_rows_where_the_contract_join_left_them(spark):
    """A join too large to broadcast deals the rows by contract, which histories can use."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        plan = executed_plan(holdings.wallet_stats_as_of_history(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset(threshold)
    assert "Exchange hashpartitioning(contract_address" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*token_id", plan)


def test_short_histories_are_shuffled_once(spark):
    """One shuffle each for the rows, the sums per contract and those per wallet."""
    stats = holdings.wallet_stats(spark, data_dir("sf0.001"))
    stats.collect()
    final = executed_plan(stats).partition("== Initial Plan ==")[0]
    shuffles = re.findall(r"(?<!Reused)Exchange hashpartitioning\(([^,)]*)", final)
    assert len(shuffles) == 3, shuffles
