"""Submitted collections: intake, resolution to contract records and the
first marketplace page request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.constants import ENDPOINT_CONTRACT
from tokenflow.operators import normalize as N
from tokenflow.operators.merge import latest_per_key
from tokenflow.sources.responses import latest_responses
from tokenflow.sources.tables import Tables


def _metadata_answers(responses: DataFrame) -> DataFrame:
    """Latest contract-metadata response of every subject (first page only)."""
    return latest_responses(responses, ENDPOINT_CONTRACT).where(F.col("page") == "")


def contract_request_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submitted seed as a contract request with attempt 1, accepted
    when its metadata lookup succeeded."""
    t = Tables(spark, tables_dir)
    answers = _metadata_answers(t.responses).select(F.col("subject").alias("_s"), F.col("ok").alias("_ok"))
    seeds = t.contract_seeds
    joined = seeds.join(answers, seeds["address"] == answers["_s"], "left")
    return joined.select(
        "address",
        "submitted_at",
        F.coalesce(F.col("start_sync"), F.lit(False)).alias("start_sync"),
        F.lit(1).alias("attempt"),
        F.coalesce(F.col("_ok"), F.lit(False)).alias("accepted"),
    )


SYNC_COLUMNS = [
    "address",
    "status",
    "start_sync",
    "name",
    "slug",
    "url",
    "created",
    "contract_type",
    "token_standard",
    "symbol",
]


def synced_contracts(tables: Tables) -> DataFrame:
    """One row per submitted address: pending, rejected or resolved, with the
    contract fields when resolved."""
    seeds = latest_per_key(
        tables.contract_seeds.withColumn("start_sync", F.coalesce(F.col("start_sync"), F.lit(False))),
        ["address"],
        ["submitted_at", "start_sync"],
        ["start_sync"],
    )
    answers = _metadata_answers(tables.responses)
    fields = N.contract_metadata(answers.where("ok")).drop("address", "sourced")
    status = answers.select(
        F.col("subject").alias("_s"),
        F.when(F.col("ok"), F.lit("resolved")).otherwise(F.lit("rejected")).alias("_status"),
    )
    joined = seeds.join(status, seeds["address"] == status["_s"], "left").join(
        fields, F.col("address") == fields["subject"], "left"
    )
    return joined.select(
        "address",
        F.coalesce(F.col("_status"), F.lit("pending")).alias("status"),
        "start_sync",
        "name",
        "slug",
        "url",
        "created",
        "contract_type",
        "token_standard",
        "symbol",
    )


def contract_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted collections resolved to contract records."""
    return synced_contracts(Tables(spark, tables_dir))


def first_page_requests(synced: DataFrame) -> DataFrame:
    """First marketplace event-page request of each resolved contract submitted
    with sync on (a null slug fails later, when fetched)."""
    return synced.where((F.col("status") == "resolved") & F.col("start_sync")).select(
        F.col("address").alias("contract_address"),
        "slug",
        F.lit(None).cast("string").alias("next_page"),
        F.lit(1).alias("attempt"),
    )


def sync_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First event-page requests for synced contracts."""
    return first_page_requests(contract_sync(spark, tables_dir))
