"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.session import shared_work_dir


def _with_least(edges: DataFrame) -> DataFrame:
    """``a, b, least``: every edge with the least neighbour of ``a``, or ``a`` itself if less."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node points once, and only at nodes that do not point on."""
    counts = edges.agg(F.count("*"), F.count_distinct("a")).first()
    if counts[0] != counts[1]:
        return False
    heads = edges.select(F.col("b").alias("a")).distinct()
    return edges.join(heads, "a", "left_semi").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``a, b`` for every node ``a`` that is not the least of its component, ``b``.

    Each round links the greater neighbours of every node to its least neighbour,
    then the lesser ones, so paths shrink by half or more and rounds grow with
    the logarithm of the longest path.  Every round is written to the session's
    checkpoint folder.  ``edges`` has two columns of node ids; repeated edges and
    loops do no harm.
    """
    shared_work_dir(edges.sparkSession)
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = now.where("a != b").distinct().checkpoint()
    while not _is_settled(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        linked = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        linked = linked.checkpoint()
        low = _with_least(linked)
        now = (
            low.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(low.select("a", F.col("least").alias("b")))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
    return now
