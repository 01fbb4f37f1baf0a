"""Reference SQL (DuckDB dialect) for the ledger jobs of
:mod:`tokenflow.plans.ledger`, over the landed tables registered as views."""

LEDGER_RECORD_VALIDATE_SQL = """
SELECT event_id,
  transaction_hash || '-' || CAST(transaction_offset AS VARCHAR) || '-' || CAST(log_offset AS VARCHAR) AS ledger_key,
  CASE WHEN transaction_hash IS NULL THEN 'missing transaction_hash'
       WHEN transaction_offset IS NULL THEN 'missing transaction_offset'
       WHEN log_offset IS NULL THEN 'missing log_offset' END AS reason
FROM transfer_events
"""

_CHANGES = """
changes AS (
  SELECT key, CASE WHEN coalesce(json_valid(payload.after), false) THEN payload.after END AS a
  FROM ledger_changes
),
readable AS (SELECT key, a FROM changes WHERE a IS NOT NULL AND json_type(a) = 'OBJECT'),
scan AS (
  SELECT key AS change_key, 'from' AS role,
    CASE WHEN json_type(a, '$.data.fromAddress') = 'VARCHAR' THEN a ->> '$.data.fromAddress' END AS address
  FROM readable
  UNION ALL
  SELECT key AS change_key, 'to' AS role,
    CASE WHEN json_type(a, '$.data.toAddress') = 'VARCHAR' THEN a ->> '$.data.toAddress' END AS address
  FROM readable
)
"""

CDC_TRANSFER_SCAN_SQL = "WITH " + _CHANGES + "SELECT * FROM scan WHERE address IS NOT NULL"

CHANGED_WALLETS_SQL = (
    "WITH "
    + _CHANGES
    + """
SELECT DISTINCT address FROM scan
WHERE address IS NOT NULL AND address <> '0x0000000000000000000000000000000000000000'
  AND address NOT IN (SELECT address FROM contracts WHERE address IS NOT NULL)"""
)

_LEDGER = """
ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_hash, transaction_offset, log_offset
      ORDER BY event_timestamp DESC, event_id DESC) AS rn
    FROM transfer_events
    WHERE transaction_hash IS NOT NULL AND transaction_offset IS NOT NULL AND log_offset IS NOT NULL)
  WHERE rn = 1
)
"""

CONTRACT_CHANGE_WALLETS_SQL = (
    "WITH "
    + _LEDGER
    + """,
touched AS (
  SELECT * FROM ledger WHERE contract_address IN (
    SELECT address FROM contracts WHERE sourced >= TIMESTAMPTZ '2024-01-01 00:00:00+00')
)
SELECT DISTINCT address FROM (
  SELECT from_address AS address FROM touched UNION ALL SELECT to_address FROM touched)
WHERE address IS NOT NULL AND address <> '0x0000000000000000000000000000000000000000'"""
)

UNKNOWN_CONTRACT_DISCOVERY_SQL = """
SELECT DISTINCT contract_address AS address, CAST(1 AS INTEGER) AS attempt, false AS start_sync
FROM transfer_events
WHERE contract_address IS NOT NULL
  AND contract_address NOT IN (SELECT address FROM contracts WHERE address IS NOT NULL)
"""

CONTRACT_UPSERT_SQL = """
SELECT address, name, slug, url, created, contract_type, token_standard, symbol, sourced FROM (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY sourced DESC, token_standard DESC NULLS LAST,
    name DESC NULLS LAST, slug DESC NULLS LAST, url DESC NULLS LAST, created DESC NULLS LAST,
    contract_type DESC NULLS LAST, symbol DESC NULLS LAST) AS rn
  FROM contracts)
WHERE rn = 1
"""

CURSOR_UPSERT_SQL = """
SELECT address, source, provider, cursor, name, default_page, query, created_at FROM (
  SELECT address, data_provider.source AS source, data_provider.provider AS provider, cursor,
    data_provider.name AS name, data_provider.default_page AS default_page, query, created_at,
    row_number() OVER (PARTITION BY address, data_provider.source, data_provider.provider, cursor
      ORDER BY created_at DESC, query DESC NULLS LAST, data_provider.name DESC NULLS LAST,
      data_provider.default_page DESC NULLS LAST) AS rn
  FROM page_cursors)
WHERE rn = 1
"""

REQUEST_LOG_UPSERT_SQL = """
SELECT address, chain, source, provider, page, created_at, request FROM (
  SELECT *, row_number() OVER (PARTITION BY address, chain, source, provider, page
    ORDER BY created_at DESC, request ASC) AS rn
  FROM request_log)
WHERE rn = 1
"""
