"""Reference SQL (DuckDB dialect) for the wallet holding jobs.

Each constant computes the same result as the job of the same name in
:mod:`tokenflow.plans.holdings`, written as plain window-function SQL over the
landed tables registered as views under their table names, with ``as_of`` at
the jobs' default (2025-01-01 00:00 UTC).  The tests run both and compare.
"""

LEDGER_CTES = """
ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_hash, transaction_offset, log_offset
      ORDER BY event_timestamp DESC, event_id DESC) AS rn
    FROM transfer_events
    WHERE transaction_hash IS NOT NULL AND transaction_offset IS NOT NULL AND log_offset IS NOT NULL)
  WHERE rn = 1
),
std AS (
  SELECT address, token_standard FROM (
    SELECT address, token_standard, row_number() OVER (
      PARTITION BY address ORDER BY sourced DESC, token_standard DESC NULLS LAST) AS rn
    FROM contracts)
  WHERE rn = 1
),
wallet_rows AS (
  SELECT from_address AS address, l.* FROM ledger l
  WHERE from_address IS NOT NULL AND from_address <> '0x0000000000000000000000000000000000000000'
  UNION ALL
  SELECT to_address AS address, l.* FROM ledger l
  WHERE to_address IS NOT NULL AND to_address <> '0x0000000000000000000000000000000000000000'
    AND to_address IS DISTINCT FROM from_address
),
enriched AS (
  SELECT w.*, s.token_standard FROM wallet_rows w LEFT JOIN std s ON w.contract_address = s.address
),
hist AS (
  SELECT *,
    bool_or(NOT coalesce(lower(from_address) = lower(to_address), false)) OVER g AS mixed,
    row_number() OVER o AS seq,
    first_value(from_address) OVER o AS first_from,
    first_value(transaction_time) OVER o AS first_time,
    first_value(contract_name) OVER o AS first_name,
    CASE WHEN to_address = address THEN 1 ELSE -1 END AS sign
  FROM enriched
  WHERE token_standard IS DISTINCT FROM 'ERC20'
  WINDOW g AS (PARTITION BY address, contract_address, token_id),
         o AS (PARTITION BY address, contract_address, token_id
               ORDER BY transaction_time ASC NULLS FIRST, transaction_offset, log_offset, transaction_hash)
),
kept AS (SELECT * FROM hist WHERE mixed),
periods AS (
  SELECT address, contract_address, token_id, CAST((seq - 1) // 2 + 1 AS INTEGER) AS period,
    any_value(first_name) AS contract_name,
    any_value(token_standard) AS token_standard,
    CAST(sum(sign) AS INTEGER) AS net_count,
    CAST(CASE
      WHEN count(*) = 2 AND count(transaction_time) = 2
        THEN (epoch_us(max(transaction_time)) - epoch_us(min(transaction_time))) // 86400000000
      WHEN count(*) = 1 AND count(transaction_time) = 1 AND sum(sign) = 1
        THEN (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(min(transaction_time))) // 86400000000
    END AS BIGINT) AS duration_days,
    coalesce(any_value(first_from) = '0x0000000000000000000000000000000000000000', false) AS minted,
    list(transaction_hash ORDER BY seq) FILTER (WHERE transaction_hash IS NOT NULL) AS transaction_hashes,
    any_value(first_time) AS first_time
  FROM kept
  GROUP BY address, contract_address, token_id, (seq - 1) // 2
),
wallets AS (SELECT DISTINCT address FROM wallet_rows),
bad AS (SELECT DISTINCT address FROM kept WHERE token_id IS NULL OR contract_address IS NULL),
held AS (
  SELECT address, contract_address, bool_or(first_time IS NULL) AS null_first, min(first_time) AS t
  FROM periods WHERE net_count > 0 GROUP BY address, contract_address
),
held_list AS (
  SELECT address, list(contract_address ORDER BY null_first DESC, t ASC, contract_address ASC) AS asset_contracts
  FROM held GROUP BY address
),
agg AS (
  SELECT address,
    avg(duration_days) AS hold_time_avg,
    max(duration_days) AS hold_time_max,
    min(duration_days) AS hold_time_min,
    count(*) FILTER (WHERE minted) AS mints,
    count(*) AS transactions,
    coalesce(sum(net_count) FILTER (WHERE net_count > 0), 0) AS tokens
  FROM periods GROUP BY address
),
stats AS (
  SELECT w.address,
    CAST(a.hold_time_avg AS DOUBLE) AS hold_time_avg,
    CAST(a.hold_time_max AS INTEGER) AS hold_time_max,
    CAST(a.hold_time_min AS INTEGER) AS hold_time_min,
    CAST(coalesce(a.mints, 0) AS INTEGER) AS mints,
    CAST(coalesce(a.transactions, 0) AS INTEGER) AS transactions,
    CAST(coalesce(a.tokens, 0) AS INTEGER) AS tokens,
    coalesce(h.asset_contracts, CAST([] AS VARCHAR[])) AS asset_contracts,
    CAST(len(coalesce(h.asset_contracts, CAST([] AS VARCHAR[]))) AS INTEGER) AS asset_contract_count
  FROM wallets w
  LEFT JOIN agg a ON a.address = w.address
  LEFT JOIN held_list h ON h.address = w.address
  WHERE w.address NOT IN (SELECT address FROM bad)
)
"""

WALLET_STATS_SQL = "WITH " + LEDGER_CTES + "SELECT * FROM stats"

CURRENT_HOLDINGS_SQL = (
    "WITH " + LEDGER_CTES + "SELECT address, tokens, asset_contracts, asset_contract_count FROM stats"
)

HOLD_TIME_STATS_SQL = (
    "WITH " + LEDGER_CTES + "SELECT address, hold_time_min, hold_time_max, hold_time_avg FROM stats"
)

ACTIVITY_COUNTS_SQL = "WITH " + LEDGER_CTES + "SELECT address, mints, transactions FROM stats"

HOLDING_PERIODS_SQL = (
    "WITH "
    + LEDGER_CTES
    + """SELECT address, contract_address, token_id, period, contract_name, token_standard,
       net_count, duration_days, minted, transaction_hashes FROM periods"""
)

SIGNED_MOVEMENTS_SQL = (
    "WITH "
    + LEDGER_CTES
    + """SELECT address, transaction_hash, transaction_offset, log_offset, contract_address,
       token_id, CAST(seq AS INTEGER) AS seq, CAST(sign AS INTEGER) AS sign, transaction_time FROM kept"""
)

MINT_ORIGIN_SQL = (
    "WITH "
    + LEDGER_CTES
    + """SELECT address, contract_address, token_id,
       coalesce(first_from = '0x0000000000000000000000000000000000000000', false) AS minted
       FROM kept WHERE seq = 1"""
)

SELF_TRANSFER_PRUNE_SQL = (
    "WITH "
    + LEDGER_CTES
    + """SELECT address, contract_address, token_id, CAST(count(*) AS INTEGER) AS transfers
       FROM kept GROUP BY address, contract_address, token_id"""
)

WALLET_REJECTS_SQL = (
    "WITH "
    + LEDGER_CTES
    + """, bad_groups AS (
  SELECT address, contract_address, token_id, any_value(first_time) AS first_time,
    CASE WHEN token_id IS NULL THEN 0 ELSE 1 END AS rank
  FROM kept WHERE token_id IS NULL OR contract_address IS NULL
  GROUP BY address, contract_address, token_id
)
SELECT address,
  CASE WHEN arg_min(rank, (first_time IS NOT NULL, coalesce(first_time, TIMESTAMPTZ '1970-01-01 00:00:00+00'), rank)) = 0
       THEN 'missing token id' ELSE 'missing contract address' END AS reason
FROM bad_groups GROUP BY address"""
)

WALLET_HISTORY_SQL = (
    "WITH "
    + LEDGER_CTES
    + """SELECT address, transaction_hash, transaction_offset, log_offset, transaction_time,
       from_address, to_address, contract_address, contract_name, token_id FROM wallet_rows"""
)

CONTRACT_ENRICH_SQL = (
    "WITH "
    + LEDGER_CTES
    + """SELECT l.transaction_hash, l.transaction_offset, l.log_offset, l.contract_address, s.token_standard
       FROM ledger l LEFT JOIN std s ON l.contract_address = s.address"""
)

NON_FUNGIBLE_FILTER_SQL = (
    "WITH "
    + LEDGER_CTES
    + """SELECT l.transaction_hash, l.transaction_offset, l.log_offset, l.contract_address, s.token_standard
       FROM ledger l LEFT JOIN std s ON l.contract_address = s.address
       WHERE s.token_standard IS DISTINCT FROM 'ERC20'"""
)

COLLECTION_HOLDERS_SQL = (
    "WITH "
    + LEDGER_CTES
    + """
SELECT contract_address, CAST(count(*) AS INTEGER) AS holders, CAST(sum(t) AS BIGINT) AS tokens
FROM (
  SELECT address, contract_address, sum(net_count) AS t
  FROM periods WHERE net_count > 0
  GROUP BY address, contract_address)
WHERE address NOT IN (SELECT address FROM bad)
GROUP BY contract_address
"""
)
