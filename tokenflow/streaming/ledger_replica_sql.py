"""Reference SQL (DuckDB dialect) for the ledger replica."""

LEDGER_REPLICA_SQL = """
WITH changes AS (
  SELECT key, payload.ts_ms AS ts_ms, coalesce(payload.op = 'd', false) AS deleted,
    CASE WHEN json_valid(payload.after) THEN payload.after END AS after
  FROM ledger_changes
),
newest AS (
  SELECT * FROM changes
  WHERE deleted OR CASE WHEN after IS NOT NULL THEN json_type(after) = 'OBJECT' ELSE false END
  QUALIFY row_number() OVER (
    PARTITION BY key ORDER BY ts_ms DESC NULLS LAST, deleted DESC, after DESC NULLS LAST) = 1
),
fields AS (SELECT key, ts_ms, json_extract(after, '$.data') AS d FROM newest WHERE NOT deleted)
SELECT key AS change_key,
  CASE WHEN json_type(d, '$.transactionHash') = 'VARCHAR' THEN d ->> '$.transactionHash' END AS transaction_hash,
  CASE WHEN json_type(d, '$.transactionOffset') IN ('UBIGINT', 'BIGINT')
    THEN CAST(d ->> '$.transactionOffset' AS BIGINT) END AS transaction_offset,
  CASE WHEN json_type(d, '$.logOffset') IN ('UBIGINT', 'BIGINT')
    THEN CAST(d ->> '$.logOffset' AS BIGINT) END AS log_offset,
  CASE WHEN json_type(d, '$.transactionTime."$date"') IN ('UBIGINT', 'BIGINT')
    THEN make_timestamptz(CAST(d ->> '$.transactionTime."$date"' AS BIGINT) * 1000) END AS transaction_time,
  CASE WHEN json_type(d, '$.fromAddress') = 'VARCHAR' THEN d ->> '$.fromAddress' END AS from_address,
  CASE WHEN json_type(d, '$.toAddress') = 'VARCHAR' THEN d ->> '$.toAddress' END AS to_address,
  CASE WHEN json_type(d, '$.assetContractAddress') = 'VARCHAR'
    THEN d ->> '$.assetContractAddress' END AS contract_address,
  CASE WHEN json_type(d, '$.tokenId') = 'VARCHAR' THEN d ->> '$.tokenId' END AS token_id,
  make_timestamptz(ts_ms * 1000) AS changed_at
FROM fields
"""
