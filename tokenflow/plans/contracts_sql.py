"""Reference SQL (DuckDB dialect) for the submitted-collection jobs of
:mod:`tokenflow.plans.contracts`, over the landed tables registered as views."""

_ANSWERS = """
answers AS (
  SELECT * EXCLUDE (rn),
    coalesce(status_code BETWEEN 200 AND 299, false)
      AND coalesce(json_valid(body), false) AND coalesce(json_type(body) = 'OBJECT', false) AS ok
  FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, subject, page
      ORDER BY fetched_at DESC, url DESC, body DESC NULLS LAST) AS rn
    FROM responses WHERE endpoint = 'contract' AND page = '')
  WHERE rn = 1
)
"""

CONTRACT_REQUEST_INTAKE_SQL = (
    "WITH "
    + _ANSWERS
    + """
SELECT s.address, s.submitted_at, coalesce(s.start_sync, false) AS start_sync, CAST(1 AS INTEGER) AS attempt,
  coalesce(a.ok, false) AS accepted
FROM contract_seeds s LEFT JOIN answers a ON a.subject = s.address"""
)

_SYNC = (
    _ANSWERS
    + """,
seeds AS (
  SELECT address, start_sync FROM (
    SELECT address, coalesce(start_sync, false) AS start_sync,
      row_number() OVER (PARTITION BY address ORDER BY submitted_at DESC, coalesce(start_sync, false) DESC) AS rn
    FROM contract_seeds)
  WHERE rn = 1
),
synced AS (
  SELECT s.address,
    CASE WHEN a.subject IS NULL THEN 'pending' WHEN a.ok THEN 'resolved' ELSE 'rejected' END AS status,
    s.start_sync,
    CASE WHEN a.ok THEN a.body ->> '$.collection.name' END AS name,
    CASE WHEN a.ok THEN a.body ->> '$.collection.slug' END AS slug,
    CASE WHEN a.ok THEN a.body ->> '$.collection.external_url' END AS url,
    CASE WHEN a.ok AND regexp_full_match(
        upper(CASE WHEN regexp_matches(a.body ->> '$.created_date', '[zZ]$') THEN a.body ->> '$.created_date'
             ELSE (a.body ->> '$.created_date') || 'Z' END),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?Z')
      THEN TRY_CAST(upper(CASE WHEN regexp_matches(a.body ->> '$.created_date', '[zZ]$') THEN a.body ->> '$.created_date'
                         ELSE (a.body ->> '$.created_date') || 'Z' END) AS TIMESTAMPTZ) END AS created,
    CASE WHEN a.ok THEN a.body ->> '$.asset_contract_type' END AS contract_type,
    CASE WHEN a.ok THEN a.body ->> '$.schema_name' END AS token_standard,
    CASE WHEN a.ok THEN a.body ->> '$.symbol' END AS symbol
  FROM seeds s LEFT JOIN answers a ON a.subject = s.address
)
"""
)

CONTRACT_SYNC_SQL = "WITH " + _SYNC + "SELECT * FROM synced"

SYNC_FANOUT_SQL = (
    "WITH "
    + _SYNC
    + """
SELECT address AS contract_address, slug, CAST(NULL AS VARCHAR) AS next_page, CAST(1 AS INTEGER) AS attempt
FROM synced WHERE status = 'resolved' AND start_sync"""
)
