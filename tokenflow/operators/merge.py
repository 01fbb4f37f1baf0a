"""Keyed merge: one whole row per key, chosen by an explicit order.

Every keyed table (ledger, contracts, cursors, statistics, request log) is kept
this way.  Stored and incoming rows are unioned and, per key, the row that is
greatest by the ordering columns wins whole, so a newer null replaces an older
value.  The choice is ``max(struct(order..., payload...))``: a built-in
aggregate with map-side partial aggregation, so a key repeated millions of
times (re-delivered copies) is collapsed before the shuffle and never gathered
in one task.  Because the payload follows the ordering columns inside the
struct, full ties are broken by the payload and the result does not depend on
input order: merging is idempotent, commutative and associative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (nulls lowest).

    ``order`` items are column names or expressions (use ``-col`` style
    expressions or negation for "least wins").  ``columns`` are the columns to
    keep besides the keys, defaulting to all others.  Null keys are a value.
    """
    keep = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [_as_column(o) for o in order]
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    # A kept column that is also a plain ordering column is read back from the
    # ordering part, so wide values (response bodies) sit in the struct once.
    in_order = {o: i for i, o in enumerate(order) if isinstance(o, str)}
    payload = [F.col(c).alias(c) for c in keep if c not in in_order]
    row = [F.struct(*payload).alias("_row")] if payload else []
    best = F.max(F.struct(*order_fields, *row)).alias("_best")
    out = [
        F.col(f"_best._o{in_order[c]}").alias(c) if c in in_order else F.col(f"_best._row.{c}").alias(c)
        for c in keep
    ]
    return df.groupBy(*keys).agg(best).select(*keys, *out)


def keyed_merge(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Merge ``incoming`` into ``stored``: the greatest row per key wins whole."""
    combined = incoming if stored is None else stored.unionByName(incoming)
    return latest_per_key(combined, keys, order).select(*combined.columns)
