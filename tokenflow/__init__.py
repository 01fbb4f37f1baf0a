"""tokenflow: NFT ingestion and wallet analytics as Spark DataFrame jobs.

The package turns landed marketplace and wallet-transaction responses into a
deduplicated transfer ledger, decides which wallets, contracts and pages still
need fetching, and computes per-wallet NFT holding statistics for all wallets
at once.  Every step is a ``DataFrame -> DataFrame`` function, so the same code
serves batch backfills and Structured Streaming micro-batches.

Layout:

* ``sources``   -- typed readers for the landed tables, topic envelopes,
                   provider responses and the ledger change feed.
* ``functions`` -- column expressions (JSON typing, ISO instants, 256-bit hex
                   to decimal, credential stripping, constants).
* ``operators`` -- the relational steps: normalisation, ledger keys, holdings,
                   discovery joins, paging, failure routing, keyed merges.
* ``plans``     -- whole jobs that read tables from a folder and compose the
                   operators; each takes ``(spark, tables_dir)``.
* ``streaming`` -- checkpointed Structured Streaming sinks and stateful gates.
"""

__version__ = "0.1.0"
