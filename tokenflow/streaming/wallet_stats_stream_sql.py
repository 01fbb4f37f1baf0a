"""Reference SQL (DuckDB dialect) for the change-driven statistics jobs of
:mod:`tokenflow.streaming.wallet_stats_stream`: the wallet statistics of every
changed wallet, as of the jobs' default time."""

from tokenflow.plans.holdings_sql import LEDGER_CTES
from tokenflow.plans.ledger_sql import _CHANGES

INCREMENTAL_WALLET_STATS_SQL = (
    "WITH "
    + LEDGER_CTES
    + ","
    + _CHANGES
    + """
SELECT * FROM stats WHERE address IN (
  SELECT address FROM scan
  WHERE address IS NOT NULL AND address <> '0x0000000000000000000000000000000000000000'
    AND address NOT IN (SELECT address FROM contracts WHERE address IS NOT NULL))"""
)

STATS_UPSERT_SQL = INCREMENTAL_WALLET_STATS_SQL
