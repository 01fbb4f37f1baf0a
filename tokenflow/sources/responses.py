"""Landed provider responses: the latest fetch of every page, typed.

A provider call is stood in for by the ``responses`` table: one row per fetch of
``(endpoint, subject, page)``.  The latest fetch wins (greatest ``fetched_at``,
ties by greatest ``url`` then ``body``), and it is *ok* when its status is 2xx
and its body parses as a JSON object.  The body is parsed once into a variant
(``doc``) that later steps read typed paths from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.functions.columns import is_json_object, json_doc
from tokenflow.operators.key_filter import likely_matches
from tokenflow.operators.merge import latest_per_key
from tokenflow.session import stored

PAGE_KEY = ["endpoint", "subject", "page"]


def latest_responses(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """One row per page: its latest fetch, with ``ok`` and the parsed ``doc``.

    Filtering by ``endpoint`` happens before the shuffle and reaches the scan.
    """
    if endpoint is not None:
        responses = responses.where(F.col("endpoint") == endpoint)
    latest = latest_per_key(
        responses,
        PAGE_KEY,
        ["fetched_at", "url", "body"],
        ["fetched_at", "url", "body", "status_code", "error_kind"],
    )
    return with_doc(latest)


def latest_responses_of(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per page of ``pages`` with its latest fetch, all null where none landed.

    The latest fetch is chosen on its time and address alone.  Bodies are read
    afterwards, and only those of the chosen fetches are shuffled.  Of fetches with
    equal time and address the greatest body wins, as in ``latest_responses``.
    """
    version = F.struct("fetched_at", "url").alias("version")
    newest = responses.select(*PAGE_KEY, version).groupBy(*PAGE_KEY).agg(F.max("version").alias("version"))
    # Written once, since the choice is needed twice below.
    chosen = stored(
        responses.sparkSession,
        pages.select(*PAGE_KEY).distinct().join(newest, PAGE_KEY, "left"),
        "chosen-fetches",
    )
    fetch = [*PAGE_KEY, "version"]
    landed = chosen.where(F.col("version").isNotNull())
    fetches = likely_matches(responses.withColumn("version", version), landed, fetch)
    rows = chosen.join(fetches.select(*fetch, "body", "status_code", "error_kind"), fetch, "left")
    latest = latest_per_key(rows, fetch, ["body"], ["body", "status_code", "error_kind"])
    return with_doc(
        latest.select(*PAGE_KEY, "version.fetched_at", "version.url", "body", "status_code", "error_kind")
    )


def with_doc(latest: DataFrame) -> DataFrame:
    doc = json_doc(F.col("body"))
    return (
        latest.withColumn("doc", doc)
        .withColumn(
            "ok",
            F.coalesce(F.col("status_code").between(200, 299), F.lit(False))
            & F.coalesce(is_json_object(F.col("body"), F.col("doc")), F.lit(False)),
        )
    )


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Latest fetches of one endpoint that are ok."""
    return latest_responses(responses, endpoint).where("ok")
