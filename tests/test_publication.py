"""Published events follow from what really landed."""

from __future__ import annotations

import json

from tests.compare import data_dir
from tokenflow.plans import publication

TOPIC_OF = {
    "contract_request": "asset_contract_request",
    "contract": "asset_contract",
    "first_event_page_request": "asset_contract_event_request",
    "marketplace_event": "asset_contract_event",
    "next_event_page_request": "asset_contract_event_request",
    "wallet_request": "address_request",
    "transfer": "transaction_event",
    "next_wallet_page": "address_request",
    "cursor": "data_provider_cursor",
    "analytics_request": "analytics_address_request",
    "wallet_stats": "analytics_address_result",
    "failure": "failure_event",
}


def test_publishing_a_batch_again_adds_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    once = publication.topic_publish(spark, folder, root=str(tmp_path), batch="march").count()
    again = publication.topic_publish(spark, folder, root=str(tmp_path), batch="march")
    assert once > 0 and again.count() == once
