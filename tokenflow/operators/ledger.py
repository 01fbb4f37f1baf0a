"""The transfer ledger: keys, validation and the latest row per transfer.

A landed transfer record is keyed by its transaction hash, transaction offset
and log offset.  All three parts are needed; records missing any are rejected
with the first missing part named.  The ledger keeps, per key, the record with
the greatest ``event_timestamp`` (then ``event_id``) whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.functions.columns import ledger_key
from tokenflow.operators.merge import latest_per_key
from tokenflow.schemas import TRANSFER_FIELD_NAMES

KEY_COLUMNS = ["transaction_hash", "transaction_offset", "log_offset"]

# Columns of a stored ledger row, in order.
LEDGER_COLUMNS = ["ledger_key", "event_id", "event_timestamp"] + TRANSFER_FIELD_NAMES

# Order that picks the winning record of one key.
RECORD_ORDER = ["event_timestamp", "event_id"]


def missing_part_reason() -> F.Column:
    """Why a record cannot be keyed, or null when all three parts are present."""
    return (
        F.when(F.col("transaction_hash").isNull(), F.lit("missing transaction_hash"))
        .when(F.col("transaction_offset").isNull(), F.lit("missing transaction_offset"))
        .when(F.col("log_offset").isNull(), F.lit("missing log_offset"))
    )


def with_ledger_key(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "ledger_key",
        ledger_key(F.col("transaction_hash"), F.col("transaction_offset"), F.col("log_offset")),
    )


def validate_records(records: DataFrame) -> DataFrame:
    """One row per record: its ledger key, or the reason it has none."""
    return records.select(
        "event_id",
        ledger_key(F.col("transaction_hash"), F.col("transaction_offset"), F.col("log_offset")).alias(
            "ledger_key"
        ),
        missing_part_reason().alias("reason"),
    )


def keyed_records(records: DataFrame) -> DataFrame:
    """Records whose three key parts are all present."""
    return records.where(
        F.col("transaction_hash").isNotNull()
        & F.col("transaction_offset").isNotNull()
        & F.col("log_offset").isNotNull()
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that cannot be keyed, with the reason (dead-letter input)."""
    return records.withColumn("reason", missing_part_reason()).where(F.col("reason").isNotNull())


def latest_ledger(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The ledger: per transfer key the latest record, whole.

    ``columns`` narrows the kept payload (key columns are always kept), so a job
    that needs a few fields reads only those from the scan.
    """
    payload = columns if columns is not None else [
        c for c in ["event_id", "event_timestamp"] + TRANSFER_FIELD_NAMES if c not in KEY_COLUMNS
    ]
    payload = [c for c in payload if c not in KEY_COLUMNS]
    return latest_per_key(keyed_records(records), KEY_COLUMNS, RECORD_ORDER, payload)


def ledger_table(records: DataFrame) -> DataFrame:
    """The stored form of the ledger: key text first, then every record column."""
    return with_ledger_key(latest_ledger(records)).select(*LEDGER_COLUMNS)
