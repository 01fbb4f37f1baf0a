"""Every failure route and every lineage rule, case by case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tokenflow.operators.envelopes import LINEAGE, ORIGIN_TYPE, header


NOW = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


# Output kind -> data type, whose tracking id it has, and its list of origins.
EXPECTED = {
    "contract_request": ("AssetContractRequest", "new", []),
    "contract": ("AssetContract", "parent", ["files", "market-api"]),
    "first_event_page_request": ("AssetContractEventRequest", "parent", ["market-api"]),
    "marketplace_event": ("AssetContractEvent", "new", ["files", "market-api"]),
    "next_event_page_request": ("AssetContractEventRequest", "new", ["market-api"]),
    "wallet_request": ("AddressRequest", "parent", ["files"]),
    "transfer": ("TransactionEvent", "parent", ["market-api"]),
    "next_wallet_page": ("AddressRequest", "parent", ["market-api"]),
    "cursor": ("DataProviderCursor", "parent", ["market-api"]),
    "analytics_request": ("AnalyticsRequest", "new", []),
    "wallet_stats": ("AnalyticsResultStatsV1", "parent", []),
    "retry": ("AddressRequest", "parent", ["files"]),
    "failure": ("DataProviderError", "parent", ["files", "market-api"]),
}


def test_every_output_kind_has_a_rule():
    assert set(EXPECTED) == set(LINEAGE)


@pytest.mark.parametrize("kind", sorted(EXPECTED))
def test_lineage_rules(spark, kind):
    # A parent event with a tracking id and one origin, all made up for the test.
    parent = spark.createDataFrame(
        [("parent-event", "track-1", [("landing", "files", "2024-05-01T00:00:00.000000Z")], "row-7")],
        f"event_id string, tracking_id string, origin {ORIGIN_TYPE}, row_key string",
    )
    h = header(
        kind,
        F.col("event_id"),
        F.col("tracking_id"),
        F.col("origin"),
        F.lit("marketplace"),
        F.lit("market-api"),
        F.col("row_key"),
        F.lit(NOW),
        data_type=F.lit("AddressRequest") if kind == "retry" else None,
    )
    first = parent.select(h.alias("h")).first().h
    again = parent.select(h.alias("h")).first().h
    data_type, tracking, origins = EXPECTED[kind]
    assert first == again  # a re-run gives the same ids
    assert first.eventId != "parent-event" and len(first.eventId) == 36
    assert first.eventTimestamp == "2024-06-01T12:00:00.000000Z"
    assert first.dataType == data_type
    assert first.version == ("2022-08-12" if kind == "wallet_stats" else "2022-06-17")
    assert first.trackingId is not None
    assert (first.trackingId == "track-1") == (tracking == "parent")
    assert [o.provider for o in first.origin] == origins
