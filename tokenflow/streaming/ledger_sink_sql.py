"""Reference SQL (DuckDB dialect) for the ledger sink jobs of
:mod:`tokenflow.streaming.ledger_sink`: the latest record per transfer key."""

CHECKPOINTED_SINK_SQL = """
SELECT transaction_hash || '-' || CAST(transaction_offset AS VARCHAR) || '-' || CAST(log_offset AS VARCHAR) AS ledger_key,
  * EXCLUDE (rn, tracking_id)
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_hash, transaction_offset, log_offset
                               ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM transfer_events
  WHERE transaction_hash IS NOT NULL AND transaction_offset IS NOT NULL AND log_offset IS NOT NULL)
WHERE rn = 1
"""

LEDGER_UPSERT_SQL = CHECKPOINTED_SINK_SQL
