"""The latest fetch of wanted pages: chosen on small columns, bodies read afterwards."""

from __future__ import annotations

import datetime as dt
import re
from tokenflow.schemas import TABLES
from tokenflow.sources.responses import PAGE_KEY, latest_responses, latest_responses_of

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def responses_frame(spark):
    """Fetches made up for the test: repeats, ties in time and in address, missing values."""
    names = TABLES["responses"].fieldNames()

    def fetch(subject, page, minute, url, body, status=200, error=None):
        at = None if minute is None else T0 + dt.timedelta(minutes=minute)
        row = {"endpoint": "events", "subject": subject, "page": page, "fetched_at": at,
               "url": url, "body": body, "status_code": status, "error_kind": error}
        return tuple(row[name] for name in names)

    rows = [
        fetch("a", "", 1, "u", '{"n": 1}'),
        fetch("a", "", 2, "u", '{"n": 2}'),
        fetch("a", "", 2, "u", '{"n": 3}'),
        fetch("a", "", 2, "u", '{"n": 3}'),
        fetch("b", "", 2, None, '{"n": 4}'),
        fetch("b", "", 2, "u", None, None, "timeout"),
        fetch("c", "x", 1, None, "[]", 503),
        fetch("unwanted", "", 1, "u", '{"n": 5}'),
    ]
    return spark.createDataFrame(rows, TABLES["responses"])


def test_late_bodies_equal_the_plain_choice(spark):
    responses = responses_frame(spark)
    wanted = spark.createDataFrame(
        [("events", s, p) for s, p in (("a", ""), ("a", ""), ("b", ""), ("c", "x"), ("missing", ""))],
        "endpoint string, subject string, page string",
    )
    columns = [*PAGE_KEY, "fetched_at", "url", "body", "status_code", "error_kind", "ok"]
    got = {tuple(r) for r in latest_responses_of(responses, wanted).select(*columns).collect()}
    plain = {tuple(r) for r in latest_responses(responses).where("subject != 'unwanted'").select(*columns).collect()}
    assert got == plain | {("events", "missing", "", None, None, None, None, None, False)}
    assert [r[5] for r in got if r[1] == "a"] == ['{"n": 3}']


def test_bodies_are_shuffled_only_after_the_choice(spark):
    responses = responses_frame(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = latest_responses_of(responses, responses.select(*PAGE_KEY))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    filtered = next(i for i, line in enumerate(lines) if "BroadcastHashJoin [_bitmap" in line)
    # Below the filter only the bitmaps' own small keys are exchanged.
    below = [line for line in lines[filtered:] if re.search(r"\bExchange\b", line)]
    assert len(below) == 1 and "hashpartitioning(_bitmap" in below[0]
