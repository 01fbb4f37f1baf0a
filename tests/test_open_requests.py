"""Requests that jobs keep: whole, with the greatest attempt, and each under an id of its own."""

from __future__ import annotations

import datetime as dt

from tests.compare import data_dir
from tokenflow.functions.constants import TOPIC_ADDRESS_REQUEST, TOPIC_EVENT_REQUEST
from tokenflow.plans import recorded
from tokenflow.sources.topics import requests
from tokenflow.streaming.job_tables import JobTables

FIELDS = ["topic", "key", "tracking_id", "address", "next_page", "attempt"]


def test_retries_are_kept_whole(spark, tmp_path):
    """The kept requests read like landed ones, and those of collections still name their collection."""
    folder, root = data_dir("sf0.1"), str(tmp_path / "jobs")
    again = recorded.retry_requeue(spark, folder, root=root)
    kept = JobTables(spark, root).waiting_records()
    read = [requests(kept, topic) for topic in (TOPIC_ADDRESS_REQUEST, TOPIC_EVENT_REQUEST)]
    found = {tuple(r) for rows in read for r in rows.select(*FIELDS).collect()}
    assert found and found <= {tuple(r) for r in again.select(*FIELDS).collect()}
    slugs = [r["slug"] for r in read[1].select("slug").collect()]
    assert slugs and None not in slugs


def test_earlier_log_row_wins_a_tie(spark, tmp_path):
    tables = JobTables(spark, str(tmp_path / "jobs"))
    day = dt.datetime(2024, 1, 1)
    schema = "address string, chain string, source string, provider string, page string, created_at timestamp, request string"
    for request, at in [("b", day), ("c", day), ("a", day), ("old", day - dt.timedelta(1))]:
        tables.write("request_log", spark.createDataFrame([("w", None, "s", "p", "0", at, request)], schema), "test")
    assert [r["request"] for r in tables.read("request_log").collect()] == ["b"]
