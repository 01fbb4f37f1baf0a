"""Finding benchmark passages in documents by winnowing.

A leak is a run of ``WINDOW`` words that a document shares with a benchmark
item.  Looking up every run of every document would be wasteful, so both sides
keep only some fingerprints: the least hash of a shorter run (``GRAM`` words) in
every ``SPAN`` neighbouring ones.  A shared run of ``GRAM + SPAN - 1 = WINDOW``
words holds one whole such neighbourhood, so both sides keep the same
fingerprint from it: no shared window is missed.  A common fingerprint is then
extended to the full windows around it, which decide.

Items with fewer words than a window are one window of their own length; no
fingerprint is sure to fall into them, so their lengths are looked up in full.

The benchmark is read in blocks of bounded size.  Each block is sent to the
tasks, and the documents pass every block once; findings are carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.words import (
    byte_slices,
    gram_hashes,
    gram_hashes_at,
    gram_starts,
    word_hashes,
)
from tokenflow.session import shared_work_dir

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1
BLOCK_BYTES = 16 << 20

FOUND = "doc_id long, text string, n_words long, starts array<long>, stops array<long>, items array<string>"


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept fingerprints of a row of words.

    A hash is kept if it is the least of some ``SPAN`` neighbours; of equal ones
    all are kept.  The highest of the least values over all neighbourhoods of a
    position equals its own hash exactly then.
    """
    hashes = gram_hashes(words, GRAM)
    count = len(hashes) - SPAN + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    least = hashes[:count].copy()
    for step in range(1, SPAN):
        np.minimum(least, hashes[step : step + count], out=least)
    highest = np.zeros(len(hashes), dtype=np.uint64)
    for step in range(SPAN):
        np.maximum(highest[step : step + count], least, out=highest[step : step + count])
    kept = np.flatnonzero(highest == hashes)
    return kept, hashes[kept]


@dataclass
class Windows:
    """The distinct windows of one length, sorted by hash.

    The items that hold window ``w`` are ``items[bounds[w]:bounds[w + 1]]``.
    """

    length: int
    hashes: np.ndarray
    bounds: np.ndarray
    items: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(place in hashes, window)`` of equal windows, at most one a place."""
        if not len(self.hashes):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        window = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at = np.flatnonzero(self.hashes[window] == hashes)
        return at, window[at]

    def items_of(self, owners: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(owner, item)`` from pairs ``(owner, window)``; each of these is spread out once."""
        pairs = np.unique(owners * len(self.hashes) + windows)
        owners, windows = np.divmod(pairs, max(1, len(self.hashes)))
        counts = self.bounds[windows + 1] - self.bounds[windows]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(owners, counts), self.items[np.repeat(self.bounds[windows], counts) + step]


@dataclass
class BenchmarkBlock:
    names: np.ndarray
    fingerprints: np.ndarray
    windows: Windows
    short: list[Windows]


def build_block(names: list[str], texts: pa.Array, least_words: int = 1) -> BenchmarkBlock:
    """Index items; those without words or with fewer than ``least_words`` have no windows."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    prints = [winnow(words[a:b])[1] for a, b in zip(bounds[:-1], bounds[1:])]

    def windows(length: int, chosen: np.ndarray) -> Windows:
        starts = gram_starts(bounds, length)
        owner = np.searchsorted(bounds, starts, side="right") - 1
        starts, owner = starts[chosen[owner]], owner[chosen[owner]]
        pairs = np.rec.fromarrays([gram_hashes_at(words, starts, length), owner], names="h,i")
        pairs = np.unique(pairs)
        hashes, firsts = np.unique(pairs.h, return_index=True)
        return Windows(length, hashes, np.append(firsts, len(pairs)), np.ascontiguousarray(pairs.i))

    short = [windows(n, counts == n) for n in range(least_words, WINDOW) if (counts == n).any()]
    return BenchmarkBlock(
        np.array(names, dtype=object),
        np.unique(np.concatenate([np.zeros(0, np.uint64), *prints])),
        windows(WINDOW, counts >= WINDOW),
        short,
    )


def shared_windows(
    block: BenchmarkBlock, words: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, Windows]]:
    """Word positions and numbers of the benchmark windows that occur in the texts, for each length."""
    at, hashes = winnow(words)
    if len(block.fingerprints):
        place = np.minimum(np.searchsorted(block.fingerprints, hashes), len(block.fingerprints) - 1)
        at = at[block.fingerprints[place] == hashes]
        starts = np.unique(at[:, None] - np.arange(SPAN))
        starts = starts[starts >= 0]
        ends = bounds[np.searchsorted(bounds, starts, side="right")] if len(starts) else starts
        starts = starts[starts + WINDOW <= ends]
        found, numbers = block.windows.find(gram_hashes_at(words, starts, WINDOW))
        yield starts[found], numbers, block.windows
    for windows in block.short:
        starts = gram_starts(bounds, windows.length)
        found, numbers = windows.find(gram_hashes_at(words, starts, windows.length))
        yield starts[found], numbers, windows


def _lists(values: list, owners: np.ndarray, count: int, kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=count))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def scan_slice(block: BenchmarkBlock, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Add one block's findings to what earlier blocks found in the same rows."""
    words, bounds = word_hashes(rows.column(1))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    earlier = np.repeat(np.arange(len(rows)), np.diff(rows.column(3).offsets.to_numpy()))
    np.add.at(edges, rows.column(3).flatten().to_numpy() + bounds[earlier], 1)
    np.add.at(edges, rows.column(4).flatten().to_numpy() + bounds[earlier], -1)
    pairs = [np.zeros(0, dtype=np.int64)]
    for starts, numbers, windows in shared_windows(block, words, bounds):
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + windows.length, -1)
        owners, items = windows.items_of(np.searchsorted(bounds, starts, side="right") - 1, numbers)
        pairs.append(owners * len(block.names) + items)
    hit = np.cumsum(edges)[:-1] > 0
    first = np.zeros(len(words) + 1, dtype=bool)
    first[bounds] = True
    starts = np.flatnonzero(hit & (first[:-1] | ~np.concatenate([[False], hit[:-1]])))
    stops = np.flatnonzero(hit & (first[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
    owner = np.searchsorted(bounds, starts, side="right") - 1
    pairs = np.unique(np.concatenate(pairs))
    names = rows.column(5).to_pylist()
    for text, item in zip(pairs // max(1, len(block.names)), pairs % max(1, len(block.names))):
        names[text].append(block.names[item])
    return pa.RecordBatch.from_arrays(
        [
            rows.column(0),
            rows.column(1),
            pa.array(np.diff(bounds)),
            _lists(starts - bounds[owner], owner, len(rows), pa.int64()),
            _lists(stops - bounds[owner], owner, len(rows), pa.int64()),
            pa.array([sorted({n for n in found if n is not None}) for found in names], pa.list_(pa.string())),
        ],
        ["doc_id", "text", "n_words", "starts", "stops", "items"],
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, least_words: int = 1, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Which words of every document lie in a window of a benchmark item.

    Returns one row per row of ``documents``: ``doc_id, text, n_words``, the runs of hit
    words as ``starts`` and ``stops`` (word numbers from 0), and ``items``, the
    distinct ids, as sorted text, of the items found.  Null and empty texts have
    no words and no hits.  An item without an id marks words but is not listed.
    ``least_words`` leaves out shorter items.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    nothing = F.array().cast("array<long>")
    found = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        nothing.alias("starts"),
        nothing.alias("stops"),
        F.array().cast("array<string>").alias("items"),
    )
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == number).toArrow()
        block = build_block(part["name"].to_pylist(), part["text"], least_words)
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = 0
                for texts in byte_slices(batch.column(1)):
                    yield scan_slice(shared.value, batch.slice(done, len(texts)))
                    done += len(texts)

        if number:
            shared_work_dir(spark)
            found = found.checkpoint()
        found = found.mapInArrow(scan, FOUND)
    return found
