"""Exact top-k search by inner product over vector-approximation files.

Every vector is kept twice: exactly, and as the cells of a grid into which its
components fall.  The centre of the cells gives, for a query, a bound that the
exact score cannot exceed.  A task scans the cells of its block of vectors
first, then reads exact vectors in the order of their bounds and stops a query
once its k-th best exact score beats every bound not yet read.

Queries and vectors are cut into blocks by a hash of their id, and each pair of
blocks is one task of bounded memory.  Each task returns at most k rows per
query, so the final ranking sees few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 64
QUERY_BLOCK = 16_384
VECTOR_BLOCK = 8_192
SCAN_QUERIES = 128


def whole_components(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down, as ``array<long>``.

    Null if the vector is null or has a null, infinite or undefined component.
    """
    usable = ~F.exists(
        vector,
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == F.lit(float("inf"))),
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype=np.int64)
    owner = np.repeat(np.arange(len(lists)), lengths)
    out[owner, np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
    return out


class ApproximationFile:
    """Cells of a block of whole-number vectors, and the bounds they give."""

    def __init__(self, vectors: np.ndarray, cells: int = CELLS):
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.width = np.maximum(-(-(high - low + 1) // cells), 1)
        self.cell = ((vectors - low) // self.width).astype(np.uint8)
        self.low = low

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query (row) and vector (column), a value its inner product cannot exceed.

        The centre of the cells gives the middle of the possible scores, and half
        of each cell's width, times the size of the query's component, their reach.
        """
        step = queries * self.width
        middle = queries @ (self.low + (self.width - 1) / 2)
        reach = np.abs(queries) @ ((self.width - 1) / 2)
        scores = step.astype(np.float32) @ self.cell.T.astype(np.float32)
        # Single precision is off by at most this share of the summed sizes.
        slack = np.abs(step).sum(axis=1) * float(CELLS) * step.shape[1] * 2.0**-23 + 1
        return scores + (middle + reach + slack)[:, None]


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best vectors of a block, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    file = ApproximationFile(vectors)
    for start in range(0, len(queries), SCAN_QUERIES):
        some, own = queries[start : start + SCAN_QUERIES], query_ids[start : start + SCAN_QUERIES]
        bounds = file.bounds(some)
        bounds[own[:, None] == ids[None, :]] = -np.inf
        read = min(len(ids), 4 * k)
        waiting = np.arange(len(some))
        while len(waiting):
            some_bounds = bounds[waiting]
            if read < len(ids):
                best = np.argpartition(-some_bounds, read, axis=1)
                first, next_bound = best[:, :read], some_bounds[np.arange(len(waiting)), best[:, read]]
            else:
                first = np.broadcast_to(np.arange(len(ids)), some_bounds.shape)
                next_bound = np.full(len(waiting), -np.inf)
            first = np.sort(first, axis=1)
            exact = np.einsum("qvd,qd->qv", vectors[first], some[waiting])
            ranked = np.argsort(-exact, axis=1, kind="stable")
            done = np.zeros(len(waiting), dtype=bool)
            for row, query in enumerate(waiting):
                at = ranked[row]
                at = at[ids[first[row, at]] != own[query]][:k]
                certain = next_bound[row] == -np.inf
                if certain or (len(at) == k and exact[row, at[-1]] > next_bound[row]):
                    done[row] = True
                    yield np.full(len(at), own[query]), ids[first[row, at]], exact[row, at]
            waiting = waiting[~done]
            read = min(len(ids), 4 * read)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest inner products with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (``array<long>``); rows with a null
    id or vector take no part, and a shorter vector counts as filled up with zeros.  Of
    rows with the same id the greatest vector counts.  Returns ``query_id, rank,
    vec_id, score``; a query without partners has no rows.
    """
    table = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    sizes = table.agg(
        F.count("*"), F.count(F.when(is_query, 1)), F.max(F.size("vector"))
    ).first()
    vector_blocks = max(1, -(-sizes[0] // VECTOR_BLOCK))
    query_blocks = max(1, -(-sizes[1] // QUERY_BLOCK))
    width = sizes[2] or 0
    tasks = min(query_blocks * vector_blocks, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Rows with their own block number, repeated for every block of the other side.

        The number of tasks is given, so that few bytes are not taken for little work.
        """
        numbered = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
        )
        return numbered.repartition(tasks, "q", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [(np.zeros(0, np.int64),) * 3]
        if left.num_rows and right.num_rows:
            rows += search_block(
                left["vec_id"].to_numpy(),
                _matrix(left["vector"], width),
                right["vec_id"].to_numpy(),
                _matrix(right["vector"], width),
                k,
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*rows)))))

    queries = dealt(table.where(is_query), "q", query_blocks, "v", vector_blocks)
    others = dealt(table, "v", vector_blocks, "q", query_blocks)
    found = (
        queries.groupBy("q", "v")
        .cogroup(others.groupBy("q", "v"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
