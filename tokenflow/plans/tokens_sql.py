"""Reference SQL (DuckDB dialect) for the jobs about single tokens and collections."""

from tokenflow.plans.holdings_sql import LEDGER_CTES, WALLET_STATS_SQL
from tokenflow.plans.provider_sql import MARKETPLACE_EVENT_INGEST_SQL

TOKEN_OWNERSHIP_SQL = (
    "WITH "
    + LEDGER_CTES
    + """, moves AS (
  SELECT l.*,
    row_number() OVER o AS seq,
    lead(transaction_time) OVER o AS released_at,
    lead(to_address) OVER o IS NULL AS current,
    coalesce(lag(to_address) OVER o, '0x0000000000000000000000000000000000000000') AS giver
  FROM ledger l JOIN std s ON l.contract_address = s.address
  WHERE s.token_standard = 'ERC721' AND token_id IS NOT NULL AND to_address IS NOT NULL
    AND coalesce(lower(from_address) <> lower(to_address), true)
  WINDOW o AS (PARTITION BY contract_address, token_id
               ORDER BY transaction_time ASC NULLS FIRST, transaction_offset, log_offset, transaction_hash)
)
SELECT contract_address, token_id, CAST(seq AS INTEGER) AS seq, to_address AS owner,
  transaction_time AS acquired_at, released_at, current,
  coalesce(from_address = '0x0000000000000000000000000000000000000000', false) AS minted,
  lower(from_address) IS DISTINCT FROM lower(giver) AS gap
FROM moves WHERE to_address <> '0x0000000000000000000000000000000000000000'
"""
)

SALE_GAINS_SQL = (
    "WITH "
    + LEDGER_CTES
    + ", events AS ("
    + MARKETPLACE_EVENT_INGEST_SQL
    + """), sales AS (
  SELECT DISTINCT e.contract_address, e.token_id, e.transaction_hash, e.transaction_time AS sold_at,
    e.from_address AS seller, e.to_address AS buyer, e.payment_token_symbol, e.payment_token_decimals,
    e.total_price AS sale_price
  FROM events e JOIN std s ON e.contract_address = s.address
  WHERE e.event_type = 'sale' AND s.token_standard = 'ERC721' AND e.from_address IS NOT NULL
    AND e.to_address IS NOT NULL AND e.token_id IS NOT NULL AND e.transaction_time IS NOT NULL
),
earlier AS (
  SELECT s.contract_address, s.token_id, s.seller, s.sold_at, max(p.sold_at) AS bought_at
  FROM (SELECT DISTINCT contract_address, token_id, seller, sold_at FROM sales) s
  JOIN sales p ON p.contract_address = s.contract_address AND p.token_id = s.token_id
    AND p.buyer = s.seller AND p.sold_at < s.sold_at
  GROUP BY ALL
),
purchases AS (
  SELECT contract_address, token_id, buyer, sold_at AS bought_at, true AS known, min(sale_price) AS bought_price,
    min(payment_token_symbol) AS symbol, min(payment_token_decimals) AS decimals
  FROM sales GROUP BY contract_address, token_id, buyer, sold_at HAVING count(*) = 1
)
SELECT s.*, CASE WHEN p.known THEN p.bought_at END AS bought_at, p.bought_price,
  CASE WHEN regexp_full_match(s.sale_price, '[0-9]+') AND regexp_full_match(p.bought_price, '[0-9]+')
      AND s.payment_token_symbol = p.symbol AND s.payment_token_decimals = p.decimals
    THEN CAST(TRY_CAST(s.sale_price AS HUGEINT) - TRY_CAST(p.bought_price AS HUGEINT) AS VARCHAR) END AS gain
FROM sales s
LEFT JOIN earlier e ON e.contract_address = s.contract_address AND e.token_id = s.token_id
  AND e.seller = s.seller AND e.sold_at = s.sold_at
LEFT JOIN purchases p ON p.contract_address = s.contract_address AND p.token_id = s.token_id
  AND p.buyer = s.seller AND p.bought_at = e.bought_at
"""
)

COLLECTION_OVERLAP_SQL = (
    "WITH wallets AS ("
    + WALLET_STATS_SQL
    + """), held AS (SELECT address, unnest(asset_contracts) AS contract FROM wallets),
holders AS (SELECT contract, count(*) AS n FROM held GROUP BY contract)
SELECT a.contract AS contract_a, b.contract AS contract_b, count(*) AS shared_holders,
  any_value(ha.n) AS holders_a, any_value(hb.n) AS holders_b
FROM held a JOIN held b ON a.address = b.address AND a.contract < b.contract
JOIN holders ha ON ha.contract = a.contract JOIN holders hb ON hb.contract = b.contract
GROUP BY a.contract, b.contract
"""
)
