"""Keyed tables on plain Parquet: append-only batches, merged on read.

Delta or Iceberg are not assumed.  Every write appends one pre-merged batch
under ``<root>/batch=<id>``; every read unions all batches and keeps one whole
row per key by the table's order (see ``operators.merge``).  Because that merge
is idempotent, commutative and associative:

* a replayed micro-batch (at-least-once delivery) changes nothing;
* batches can be written in any order and by concurrent writers;
* nothing is ever overwritten or deleted, so a crashed write cannot lose data
  (an uncommitted Spark write leaves only its own temporary folder).

``compact`` writes the merged table as a single batch under a new root; the
old root stays for its owner to retire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.operators.merge import latest_per_key

BATCH_COLUMN = "batch"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if it is missing or holds no rows' files yet.

    Any other fault, such as a storage or permission error, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class KeyedTable:
    """A table kept as one row per ``keys``, the greatest by ``order``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        order: Sequence[str | Column],
        columns: Sequence[str],
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.columns = list(columns)

    def merge_batch(self, batch: DataFrame, batch_id: str | int) -> None:
        """Append one batch, collapsed to one row per key first."""
        rows = latest_per_key(batch.select(*self.columns), self.keys, self.order).select(*self.columns)
        (
            rows.withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
            .write.mode("append")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.root)
        )

    def exists(self) -> bool:
        return read_if_written(self.spark, self.root) is not None

    def raw(self) -> DataFrame:
        return self.spark.read.parquet(self.root)

    def read(self, schema_of: DataFrame | None = None, one_batch: bool = False) -> DataFrame:
        """The current table: one row per key.  ``schema_of`` gives the empty
        table's schema when nothing was written yet.  ``one_batch`` is for callers who know
        that only one batch was ever written: it has one row per key already."""
        if not self.exists():
            if schema_of is None:
                raise FileNotFoundError(self.root)
            return schema_of.select(*self.columns).limit(0)
        if one_batch:
            return self.raw().select(*self.columns)
        rows = self.raw().drop(BATCH_COLUMN)
        return latest_per_key(rows, self.keys, self.order).select(*self.columns)

    def compact(self, new_root: str) -> "KeyedTable":
        """Write the merged table under ``new_root`` as one batch."""
        compacted = KeyedTable(self.spark, new_root, self.keys, self.order, self.columns)
        compacted.merge_batch(self.read(), "compacted")
        return compacted
