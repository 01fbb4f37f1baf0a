"""Reference SQL (DuckDB dialect) for the request-topic jobs.

Each constant computes what the job of the same name in
:mod:`tokenflow.plans.requests` returns.  Request fields are read with their
JSON type checked first, so a missing or wrongly typed field is null.
"""


from tokenflow.plans.provider_sql import _TRANSFERS


def _s(path: str, col: str = "value") -> str:
    return f"CASE WHEN json_type({col}, '{path}') = 'VARCHAR' THEN {col} ->> '{path}' END"


def _i(path: str, col: str = "value") -> str:
    return (
        f"CASE WHEN json_type({col}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST({col} ->> '{path}' AS INTEGER) END"
    )


def _b(path: str, col: str = "value") -> str:
    return f"CASE WHEN json_type({col}, '{path}') = 'BOOLEAN' THEN CAST({col} ->> '{path}' AS BOOLEAN) END"


_REQS = f"""
reqs AS (
  SELECT topic, partition, "offset", key, value, arrived_at,
    {_s('$.header.trackingId', 'j')} AS tracking_id,
    {_s('$.data.address', 'j')} AS address,
    {_s('$.data.chain', 'j')} AS chain,
    {_s('$.data.dataProvider.source', 'j')} AS source,
    {_s('$.data.dataProvider.provider', 'j')} AS provider,
    {_s('$.data.dataProvider.defaultPage', 'j')} AS default_page,
    {_s('$.data.nextPage', 'j')} AS next_page,
    {_i('$.data.attempt', 'j')} AS attempt,
    {_s('$.data.marketSlug', 'j')} AS slug,
    {_b('$.data.startSync', 'j')} AS start_sync
  -- j is the value when it is valid JSON, else null, so no JSON function
  -- ever sees truncated text.
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM topic_records)
  WHERE coalesce(json_type(j) = 'OBJECT', false) AND coalesce(json_type(j, '$.data') = 'OBJECT', false)
)
"""

_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn),
    coalesce(status_code BETWEEN 200 AND 299, false)
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY endpoint, subject, page
      ORDER BY fetched_at DESC, url DESC, body DESC NULLS LAST) AS rn
    FROM responses)
  WHERE rn = 1
)
"""

_PAGES = """
pages AS (
  SELECT *, 'transactions' AS endpoint, address AS subject, coalesce(next_page, '0') AS page
  FROM reqs WHERE topic = 'address_request' AND address IS NOT NULL
  UNION ALL
  SELECT *, 'events' AS endpoint, slug AS subject, coalesce(next_page, '') AS page
  FROM reqs WHERE topic = 'asset_contract_event_request' AND slug IS NOT NULL
  UNION ALL
  SELECT *, 'contract' AS endpoint, address AS subject, '' AS page
  FROM reqs WHERE topic = 'asset_contract_request' AND address IS NOT NULL
),
states AS (
  SELECT p.endpoint, p.subject, p.page,
    CASE WHEN l.fetched_at IS NULL THEN 'pending' WHEN l.ok THEN 'ok' ELSE 'failed' END AS state,
    l.status_code, l.error_kind, l.fetched_at, l.body, l.url
  FROM (SELECT DISTINCT endpoint, subject, page FROM pages) p
  LEFT JOIN latest l USING (endpoint, subject, page)
),
routed AS (
  SELECT p.topic, p.partition, p."offset", p.key, p.value, p.tracking_id, p.address, p.next_page,
    CAST(coalesce(p.attempt, 1) AS INTEGER) AS attempt, s.url,
    CASE WHEN coalesce(p.attempt, 1) >= 10 THEN 'dead_letter'
         WHEN s.error_kind = 'timeout' OR s.status_code = 429 OR s.status_code >= 500 THEN 'retry'
         ELSE 'dead_letter' END AS route,
    CASE WHEN coalesce(p.attempt, 1) >= 10 THEN 'tooManyAttempts'
         WHEN s.error_kind = 'timeout' OR s.status_code = 429 OR s.status_code >= 500 THEN NULL
         WHEN s.status_code IS NOT NULL AND NOT (s.status_code BETWEEN 200 AND 299) THEN 'httpClientError'
         ELSE 'invalidBody' END AS reason
  FROM pages p JOIN states s USING (endpoint, subject, page)
  WHERE s.state = 'failed' AND p.topic IN ('address_request', 'asset_contract_event_request')
)
"""

_TS = _s("$.header.eventTimestamp", "v")

EVENT_STREAM_SCAN_SQL = f"""
WITH parsed AS (
  SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS v FROM topic_records
),
decoded AS (
  SELECT topic, partition, "offset", key, arrived_at, v,
    v IS NOT NULL AND coalesce(json_type(v) = 'OBJECT', false)
      AND coalesce(json_type(v, '$.header') = 'OBJECT', false)
      AND coalesce(json_type(v, '$.data') = 'OBJECT', false) AS valid
  FROM parsed
)
SELECT topic, partition, "offset", key, arrived_at, valid,
  CASE WHEN valid THEN {_s('$.header.eventId', 'v')} END AS event_id,
  CASE WHEN valid THEN {_s('$.header.trackingId', 'v')} END AS tracking_id,
  CASE WHEN valid THEN {_s('$.header.dataType', 'v')} END AS data_type,
  CASE WHEN valid THEN {_s('$.header.version', 'v')} END AS version,
  CASE WHEN valid AND regexp_full_match(
        upper(CASE WHEN regexp_matches({_TS}, '[zZ]$') THEN {_TS} ELSE {_TS} || 'Z' END),
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?Z')
    THEN TRY_CAST(upper(CASE WHEN regexp_matches({_TS}, '[zZ]$') THEN {_TS} ELSE {_TS} || 'Z' END)
                  AS TIMESTAMPTZ) END AS event_timestamp,
  CASE WHEN valid THEN CAST(json_extract(v, '$.data') AS VARCHAR) END AS data
FROM decoded
"""

PROVIDER_PAGE_SCAN_SQL = (
    "WITH "
    + _REQS
    + ","
    + _LATEST
    + ","
    + _PAGES
    + "SELECT endpoint, subject, page, state, status_code, error_kind, fetched_at, body FROM states"
)

FAILURE_ROUTING_SQL = (
    "WITH "
    + _REQS
    + ","
    + _LATEST
    + ","
    + _PAGES
    + 'SELECT topic, partition, "offset", attempt, route, reason FROM routed'
)

RETRY_REQUEUE_SQL = (
    "WITH "
    + _REQS
    + ","
    + _LATEST
    + ","
    + _PAGES
    + """SELECT topic, partition, "offset", key, tracking_id, address, next_page,
       CAST(attempt + 1 AS INTEGER) AS attempt FROM routed WHERE route = 'retry'"""
)

DEAD_LETTER_SQL = (
    "WITH "
    + _REQS
    + ","
    + _LATEST
    + ","
    + _PAGES
    + """SELECT topic, partition, "offset", value AS original_event,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(url,
      '(?i)([?&])(?:key|apikey)=[^&#]*', '\\1', 'g'), '&{2,}', '&', 'g'), '\\?&', '?', 'g'),
      '[?&](#|$)', '\\1', 'g') AS request,
  reason AS error,
  CASE topic WHEN 'address_request' THEN 'chainindex' ELSE 'marketfeed' END AS data_source,
  CASE topic WHEN 'address_request' THEN 'ledgerscan' ELSE 'bazaarhub' END AS data_provider
FROM routed WHERE route = 'dead_letter'"""
)

REQUEST_DEDUP_SQL = (
    "WITH "
    + _REQS
    + """,
w AS (
  SELECT *, coalesce(next_page, default_page, '0') AS page FROM reqs WHERE topic = 'address_request'
),
unlogged AS (
  SELECT * FROM w WHERE NOT EXISTS (
    SELECT 1 FROM request_log l
    WHERE l.address IS NOT DISTINCT FROM w.address AND l.chain IS NOT DISTINCT FROM w.chain
      AND l.source IS NOT DISTINCT FROM w.source AND l.provider IS NOT DISTINCT FROM w.provider
      AND l.page IS NOT DISTINCT FROM w.page)
)
SELECT topic, partition, "offset", address, chain, page FROM (
  SELECT *, row_number() OVER (PARTITION BY address, chain, source, provider, page
                               ORDER BY arrived_at, partition, "offset") AS rn FROM unlogged)
WHERE rn = 1"""
)

UNFETCHED_PAGES_SQL = (
    "WITH "
    + _REQS
    + """
SELECT topic, partition, "offset", address, provider, coalesce(next_page, default_page, '0') AS page
FROM reqs r
WHERE topic = 'address_request' AND address IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM page_cursors c
  WHERE c.address = r.address AND c.data_provider.provider = r.provider
    AND c.cursor = coalesce(r.next_page, r.default_page, '0'))"""
)

RESUME_CURSOR_SQL = (
    "WITH "
    + _REQS
    + """,
wanted AS (
  SELECT address, provider, min(coalesce(default_page, '0')) AS default_page
  FROM reqs WHERE topic = 'address_request' AND address IS NOT NULL AND provider IS NOT NULL
  GROUP BY address, provider
),
newest AS (
  SELECT * FROM (
    SELECT address, data_provider.provider AS provider, cursor, created_at,
      row_number() OVER (PARTITION BY address, data_provider.provider ORDER BY created_at DESC,
        CASE WHEN regexp_full_match(cursor, '-?[0-9]+') THEN CAST(cursor AS DECIMAL(38,0)) END DESC NULLS LAST,
        cursor DESC) AS rn
    FROM page_cursors)
  WHERE rn = 1
)
SELECT w.address, w.provider, coalesce(n.cursor, w.default_page) AS cursor, n.created_at
FROM wanted w LEFT JOIN newest n USING (address, provider)"""
)

TTL_GATE_SQL = (
    "WITH RECURSIVE "
    + _REQS
    + """,
gated AS (
  SELECT topic, partition, "offset", arrived_at,
    to_json([address, provider, coalesce(next_page, default_page, '0'), CAST(attempt AS VARCHAR)]) AS gate_key,
    INTERVAL 5 MINUTES AS ttl
  FROM reqs WHERE topic = 'address_request'
  UNION ALL
  SELECT topic, partition, "offset", arrived_at, to_json([address]) AS gate_key, INTERVAL 2 HOURS AS ttl
  FROM reqs WHERE topic IN ('analytics_address_request', 'asset_contract_request')
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY topic, gate_key ORDER BY arrived_at, partition, "offset") AS rn
  FROM gated
),
linked AS (
  SELECT o.*, (SELECT min(o2.rn) FROM ordered o2
               WHERE o2.topic = o.topic AND o2.gate_key = o.gate_key AND o2.arrived_at >= o.arrived_at + o.ttl) AS succ
  FROM ordered o
),
walk(topic, gate_key, rn) AS (
  SELECT topic, gate_key, rn FROM linked WHERE rn = 1
  UNION ALL
  SELECT l.topic, l.gate_key, l.rn FROM walk w
  JOIN linked p ON p.topic = w.topic AND p.gate_key = w.gate_key AND p.rn = w.rn
  JOIN linked l ON l.topic = p.topic AND l.gate_key = p.gate_key AND l.rn = p.succ
)
SELECT l.topic, l.partition, l."offset" FROM linked l JOIN walk w USING (topic, gate_key, rn)"""
)

CONTRACT_RESOLVE_SQL = (
    "WITH "
    + _REQS
    + ","
    + _LATEST
    + """,
meta AS (
  SELECT subject, body ->> '$.collection.name' AS name, body ->> '$.collection.slug' AS slug,
    body ->> '$.schema_name' AS token_standard
  FROM latest WHERE endpoint = 'contract' AND page = '' AND ok
)
SELECT r.topic, r.partition, r."offset", r.address, r.tracking_id, coalesce(r.start_sync, false) AS start_sync,
  m.subject IS NOT NULL AS resolved, m.name, m.slug, m.token_standard
FROM reqs r LEFT JOIN meta m ON m.subject = r.address
WHERE r.topic = 'asset_contract_request'"""
)

WALLET_LEDGER_INGEST_SQL = (
    "WITH "
    + _REQS
    + ","
    + _LATEST
    + ","
    + _TRANSFERS
    + """,
todo AS (
  SELECT DISTINCT address, coalesce(next_page, '0') AS page FROM reqs r
  WHERE topic = 'address_request' AND address IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM page_cursors c WHERE c.data_provider.provider = 'ledgerscan'
      AND c.address = r.address AND c.cursor = coalesce(r.next_page, '0'))
),
picked AS (
  SELECT t.*, l.fetched_at FROM transfers t
  JOIN todo d ON d.address = t.subject AND d.page = t.page
  JOIN latest l ON l.endpoint = 'transactions' AND l.subject = t.subject AND l.page = t.page
  WHERE (t.from_address = t.subject OR t.to_address = t.subject)
    AND t.transaction_hash IS NOT NULL AND t.transaction_offset IS NOT NULL AND t.log_offset IS NOT NULL
)
SELECT * EXCLUDE (subject, page, fetched_at, rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_hash, transaction_offset, log_offset
    -- Equal fetch times (one transfer on pages of both its wallets): the
    -- greatest row, field by field, nulls lowest.
    ORDER BY fetched_at DESC, block_height DESC NULLS LAST, transaction_time DESC NULLS LAST,
      chain DESC NULLS LAST, event_type DESC NULLS LAST, from_address DESC NULLS LAST,
      to_address DESC NULLS LAST, contract_address DESC NULLS LAST, contract_name DESC NULLS LAST,
      contract_symbol DESC NULLS LAST, token_type DESC NULLS LAST, token_id DESC NULLS LAST,
      quantity DESC NULLS LAST, payment_token_symbol DESC NULLS LAST,
      payment_token_decimals DESC NULLS LAST, total_price DESC NULLS LAST) AS rn
  FROM picked)
WHERE rn = 1"""
)
