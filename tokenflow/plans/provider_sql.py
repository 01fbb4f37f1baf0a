"""Reference SQL (DuckDB dialect) for the provider-response jobs.

Each constant computes what the job of the same name in
:mod:`tokenflow.plans.provider` returns, over the landed tables registered as
views under their names.  Typed JSON reads check the JSON type first, so a
missing or wrongly typed value is null, as in the jobs.
"""

_LATEST = """
latest AS (
  -- The body of a page that is not ok is never read: it is nulled here, so
  -- JSON functions never see truncated text.
  SELECT * EXCLUDE (body, is_ok), CASE WHEN is_ok THEN body END AS body, is_ok AS ok
  FROM (
    SELECT * EXCLUDE (rn),
      coalesce(status_code BETWEEN 200 AND 299, false)
        AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_ok
    FROM (
      SELECT *, row_number() OVER (
        PARTITION BY endpoint, subject, page
        ORDER BY fetched_at DESC, url DESC, body DESC NULLS LAST) AS rn
      FROM responses)
    WHERE rn = 1)
)
"""

_HEX_TO_DECIMAL = """
CASE WHEN regexp_full_match({x}, '(0x)?[0-9a-fA-F]+') THEN
  coalesce(nullif(ltrim(array_to_string(list_transform(list_reverse(list_reduce(
    list_transform(string_split(lower(regexp_replace({x}, '^0x', '')), ''),
                   lambda c: CAST(instr('0123456789abcdef', c) - 1 AS BIGINT)),
    lambda acc, dg:
      list_reduce(acc, lambda st, limb: {{'out': list_append(st.out, (limb * 16 + st.carry) % 1000000000),
                                         'carry': (limb * 16 + st.carry) // 1000000000}},
                  {{'out': CAST([] AS BIGINT[]), 'carry': dg}}).out
      || CASE WHEN list_reduce(acc, lambda st, limb: {{'out': CAST([] AS BIGINT[]),
                                                     'carry': (limb * 16 + st.carry) // 1000000000}},
                              {{'out': CAST([] AS BIGINT[]), 'carry': dg}}).carry > 0
              THEN [list_reduce(acc, lambda st, limb: {{'out': CAST([] AS BIGINT[]),
                                                      'carry': (limb * 16 + st.carry) // 1000000000}},
                                {{'out': CAST([] AS BIGINT[]), 'carry': dg}}).carry]
              ELSE CAST([] AS BIGINT[]) END,
    CAST([0] AS BIGINT[]))), lambda v: lpad(CAST(v AS VARCHAR), 9, '0')), ''), '0'), ''), '0')
END"""

_ISO = """
CASE WHEN regexp_full_match(
        upper(CASE WHEN regexp_matches({x}, '[zZ]$') THEN {x} ELSE {x} || 'Z' END),
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?Z')
     THEN TRY_CAST(upper(CASE WHEN regexp_matches({x}, '[zZ]$') THEN {x} ELSE {x} || 'Z' END) AS TIMESTAMPTZ)
END"""


def _iso(expr: str) -> str:
    return _ISO.format(x=expr)


_TRANSFERS = (
    """
items AS (
  SELECT subject, page, unnest(json_extract(body, '$.data.items[*]')) AS item
  FROM latest WHERE endpoint = 'transactions' AND ok
),
logs AS (
  SELECT subject, page,
    json_extract_string(item, '$.tx_hash') AS transaction_hash,
    TRY_CAST(json_extract_string(item, '$.tx_offset') AS BIGINT) AS transaction_offset,
    json_extract_string(item, '$.value') AS total_price,
    unnest(json_extract(item, '$.log_events[*]')) AS log
  FROM items
),
transfers AS (
  SELECT subject, page, transaction_hash, transaction_offset,
    TRY_CAST(json_extract_string(log, '$.log_offset') AS BIGINT) AS log_offset,
    TRY_CAST(json_extract_string(log, '$.block_height') AS BIGINT) AS block_height,
    """
    + _iso("json_extract_string(log, '$.block_signed_at')")
    + """ AS transaction_time,
    'ethereum' AS chain, 'transfer' AS event_type,
    list_filter(json_extract(log, '$.decoded.params[*]'),
                lambda p: json_extract_string(p, '$.name') = 'from')[1] ->> '$.value' AS from_address,
    list_filter(json_extract(log, '$.decoded.params[*]'),
                lambda p: json_extract_string(p, '$.name') = 'to')[1] ->> '$.value' AS to_address,
    json_extract_string(log, '$.sender_address') AS contract_address,
    json_extract_string(log, '$.sender_name') AS contract_name,
    json_extract_string(log, '$.sender_contract_ticker_symbol') AS contract_symbol,
    CAST(NULL AS VARCHAR) AS token_type,
    """
    + _HEX_TO_DECIMAL.format(x="(json_extract_string(log, '$.raw_log_topics[*]'))[-1]")
    + """ AS token_id,
    CAST(1 AS BIGINT) AS quantity, 'eth' AS payment_token_symbol, CAST(18 AS INTEGER) AS payment_token_decimals,
    total_price
  FROM logs
  WHERE json_extract_string(log, '$.decoded.name') = 'Transfer'
)
"""
)

TRANSFER_LOG_EXTRACT_SQL = "WITH " + _LATEST + "," + _TRANSFERS + "SELECT * FROM transfers"

WALLET_LOG_FILTER_SQL = (
    "WITH "
    + _LATEST
    + ","
    + _TRANSFERS
    + "SELECT * FROM transfers WHERE from_address = subject OR to_address = subject"
)

_HAS_MORE = """coalesce(CASE WHEN json_type(body, '$.data.pagination.has_more') = 'BOOLEAN'
  THEN CAST(json_extract(body, '$.data.pagination.has_more') AS BOOLEAN) END, false)"""

NUMBERED_PAGINATION_SQL = (
    "WITH "
    + _LATEST
    + """
SELECT subject AS address, page AS from_page,
  CAST(coalesce(CASE WHEN json_type(body, '$.data.pagination.page_number') IN ('BIGINT', 'UBIGINT')
    THEN CAST(json_extract(body, '$.data.pagination.page_number') AS BIGINT) END, 0) + 1 AS VARCHAR) AS next_page,
  CAST(1 AS INTEGER) AS attempt
FROM latest WHERE endpoint = 'transactions' AND ok AND """
    + _HAS_MORE
)

_CURSORS = (
    """
cursors AS (
  SELECT subject AS address, page AS cursor,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(url,
      '(?i)([?&])(?:key|apikey)=[^&#]*', '\\1', 'g'), '&{2,}', '&', 'g'), '\\?&', '?', 'g'),
      '[?&](#|$)', '\\1', 'g') AS query,
    fetched_at AS created_at,
    """
    + _HAS_MORE
    + """ AS has_more,
    'chainindex' AS source, 'ledgerscan' AS provider
  FROM latest WHERE endpoint = 'transactions' AND ok
)
"""
)

PAGE_CURSOR_LOG_SQL = "WITH " + _LATEST + "," + _CURSORS + "SELECT * FROM cursors"

LAST_PAGE_REOPEN_SQL = (
    "WITH "
    + _LATEST
    + ","
    + _CURSORS
    + """
SELECT address, cursor, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY address
    ORDER BY CAST(cursor AS DECIMAL(38,0)) DESC, cursor DESC) AS rn
  FROM cursors WHERE regexp_full_match(cursor, '-?[0-9]+'))
WHERE rn = 1 AND NOT has_more"""
)

_EVENTS = (
    """
events AS (
  SELECT subject AS slug, page, CAST(i - 1 AS INTEGER) AS position,
    json_extract(body, '$.asset_events[' || (i - 1) || ']') AS e
  FROM latest, range(1, CAST(coalesce(json_array_length(body, '$.asset_events'), 0) AS BIGINT) + 1) r(i)
  WHERE endpoint = 'events' AND ok AND json_type(body, '$.asset_events') = 'ARRAY'
),
normalized AS (
  SELECT slug, page, position,
    CASE e ->> '$.event_type' WHEN 'successful' THEN 'sale' WHEN 'transfer' THEN 'transfer' ELSE 'unknown' END
      AS event_type,
    e ->> '$.transaction.transaction_hash' AS transaction_hash,
    """
    + _iso("(e ->> '$.event_timestamp')")
    + """ AS transaction_time,
    CASE e ->> '$.event_type' WHEN 'successful' THEN e ->> '$.seller.address'
      WHEN 'transfer' THEN e ->> '$.from_account.address' END AS from_address,
    CASE e ->> '$.event_type' WHEN 'successful' THEN e ->> '$.winner_account.address'
      WHEN 'transfer' THEN e ->> '$.to_account.address' END AS to_address,
    e ->> '$.asset.asset_contract.address' AS contract_address,
    e ->> '$.asset.asset_contract.name' AS contract_name,
    e ->> '$.asset.asset_contract.symbol' AS contract_symbol,
    e ->> '$.asset.token_id' AS token_id,
    CASE WHEN regexp_full_match(e ->> '$.quantity', '-?[0-9]+')
      THEN TRY_CAST(e ->> '$.quantity' AS BIGINT) END AS quantity,
    e ->> '$.payment_token.symbol' AS payment_token_symbol,
    TRY_CAST(e ->> '$.payment_token.decimals' AS INTEGER) AS payment_token_decimals,
    e ->> '$.total_price' AS total_price
  FROM events
)
"""
)

MARKETPLACE_EVENT_NORMALIZE_SQL = "WITH " + _LATEST + "," + _EVENTS + "SELECT * FROM normalized"

TOKEN_PAGINATION_SQL = (
    "WITH "
    + _LATEST
    + """
SELECT subject AS slug, page AS from_page, body ->> '$.next' AS next_page, CAST(1 AS INTEGER) AS attempt
FROM latest
WHERE endpoint = 'events' AND ok AND json_type(body, '$.next') = 'VARCHAR' AND body ->> '$.next' <> ''"""
)

_PARTIES = """
parties AS (
  SELECT slug, page, position, 0 AS ordinal, to_address AS address FROM normalized
  UNION ALL
  SELECT slug, page, position, 1 AS ordinal, from_address AS address FROM normalized
),
counterparties AS (
  SELECT slug, page, position, CAST(ordinal AS INTEGER) AS ordinal, address FROM parties
  WHERE address IS NOT NULL AND address <> '0x0000000000000000000000000000000000000000'
)
"""

COUNTERPARTY_EXTRACT_SQL = (
    "WITH " + _LATEST + "," + _EVENTS + "," + _PARTIES + "SELECT * FROM counterparties"
)

CONTRACT_METADATA_NORMALIZE_SQL = (
    "WITH "
    + _LATEST
    + """
SELECT subject, body ->> '$.address' AS address, body ->> '$.collection.name' AS name,
  body ->> '$.collection.slug' AS slug, body ->> '$.collection.external_url' AS url,
  """
    + _iso("(body ->> '$.created_date')")
    + """ AS created,
  body ->> '$.asset_contract_type' AS contract_type, body ->> '$.schema_name' AS token_standard,
  body ->> '$.symbol' AS symbol, fetched_at AS sourced
FROM latest WHERE endpoint = 'contract' AND page = '' AND ok"""
)

_TYPES = """
abi AS (
  SELECT subject, fetched_at, body, row_number() OVER (
    PARTITION BY subject ORDER BY fetched_at DESC, body DESC) AS rn
  FROM responses
  WHERE endpoint = 'abi' AND status_code BETWEEN 200 AND 299
    AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND fetched_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAYS
),
types AS (
  SELECT subject AS address,
    CASE WHEN json_type(body, '$.status') = 'VARCHAR' AND body ->> '$.status' = '1' THEN 'contract'
         WHEN json_type(body, '$.status') = 'VARCHAR' THEN 'external'
         ELSE 'unknown' END AS address_type,
    fetched_at AS classified_at
  FROM abi WHERE rn = 1
)
"""

ADDRESS_CLASSIFY_SQL = "WITH " + _TYPES + "SELECT * FROM types"

WALLET_DISCOVERY_SQL = (
    "WITH "
    + _LATEST
    + ","
    + _EVENTS
    + ","
    + _PARTIES
    + ","
    + _TYPES
    + """
SELECT DISTINCT c.address, 'ethereum' AS chain, 'ledgerscan' AS provider, '0' AS page, CAST(1 AS INTEGER) AS attempt
FROM counterparties c JOIN types t ON c.address = t.address WHERE t.address_type = 'external'"""
)

_CHAIN = """
links AS (
  SELECT l.endpoint, l.subject, l.page AS node, l.ok,
    CASE WHEN l.ok AND json_type(l.body, '$.next') = 'VARCHAR' AND l.body ->> '$.next' <> ''
         THEN l.body ->> '$.next' END AS nxt
  FROM latest l WHERE l.endpoint = 'events'
),
edges AS (
  SELECT a.endpoint, a.subject, a.node, a.ok, b.node AS succ
  FROM links a LEFT JOIN links b ON a.endpoint = b.endpoint AND a.subject = b.subject AND a.nxt = b.node
),
walk(endpoint, subject, node, hop, visited) AS (
  SELECT endpoint, subject, node, 0, [node] FROM edges WHERE node = ''
  UNION ALL
  SELECT e.endpoint, e.subject, e.node, w.hop + 1, list_append(w.visited, e.node)
  FROM walk w JOIN edges p ON p.endpoint = w.endpoint AND p.subject = w.subject AND p.node = w.node
  JOIN edges e ON e.endpoint = p.endpoint AND e.subject = p.subject AND e.node = p.succ
  WHERE NOT list_contains(w.visited, e.node)
),
token_pages AS (
  SELECT w.endpoint, w.subject, w.node AS page, CAST(w.hop AS INTEGER) AS hop, e.ok
  FROM walk w JOIN edges e USING (endpoint, subject, node)
),
numbered AS (
  SELECT endpoint, subject, page, CAST(page AS BIGINT) AS n, ok,
    CASE WHEN ok AND """ + _HAS_MORE + """ THEN 0 ELSE 1 END AS stop
  FROM latest WHERE endpoint = 'transactions' AND regexp_full_match(page, '0|[1-9][0-9]{0,17}')
),
numbered_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, subject ORDER BY n) - 1 AS rk,
    coalesce(sum(stop) OVER (PARTITION BY endpoint, subject ORDER BY n
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops_before
  FROM numbered
),
numbered_pages AS (
  SELECT endpoint, subject, page, CAST(n AS INTEGER) AS hop, ok FROM numbered_ranked
  WHERE n = rk AND stops_before = 0
)
"""

PAGE_CHAIN_SQL = (
    "WITH RECURSIVE "
    + _LATEST
    + ","
    + _CHAIN
    + "SELECT * FROM token_pages UNION ALL SELECT * FROM numbered_pages"
)

MARKETPLACE_EVENT_INGEST_SQL = (
    "WITH RECURSIVE "
    + _LATEST
    + ","
    + _CHAIN
    + ","
    + _EVENTS
    + """
SELECT n.* FROM normalized n
WHERE EXISTS (SELECT 1 FROM token_pages t WHERE t.subject = n.slug AND t.page = n.page AND t.ok)"""
)

MARKETPLACE_SALE_VOLUME_SQL = (
    "WITH RECURSIVE "
    + _LATEST
    + ","
    + _CHAIN
    + ","
    + _EVENTS
    + """,
sales AS (
  SELECT n.slug, CAST(n.transaction_time AS DATE) AS day, n.payment_token_symbol,
    CASE WHEN regexp_full_match(n.total_price, '[0-9]{1,38}')
         THEN CAST(n.total_price AS DECIMAL(38,0)) END AS price
  FROM normalized n
  WHERE n.event_type = 'sale'
    AND EXISTS (SELECT 1 FROM token_pages t WHERE t.subject = n.slug AND t.page = n.page AND t.ok))
SELECT slug, day, payment_token_symbol,
  CAST(count(*) AS BIGINT) AS sales,
  CAST(count(price) AS BIGINT) AS priced_sales,
  CAST(CAST(sum(price) AS DECIMAL(38,0)) AS VARCHAR) AS volume
FROM sales GROUP BY slug, day, payment_token_symbol"""
)
