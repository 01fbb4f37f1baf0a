"""Packing documents into fixed-length training sequences with little padding.

Token lengths are bounded by the sequence length, so how many pieces there are
of each length is a table of at most that many rows, whatever the size of the
corpus.  The packing is planned on that table and then applied to the pieces:

1.  *Linear grouping.*  The large lengths are sorted and cut into groups of equal
    piece counts; within a group every length is rounded up to the longest.
2.  *Configurations.*  With few sizes left, the fullest combination of sizes that
    fits a sequence is found exactly (a knapsack over the sizes), used as often
    as the counts allow, and so on until no large piece is left.
3.  *Substitution.*  The rounded sizes are replaced by actual lengths, which are
    no longer, so every sequence still fits.
4.  *Best fit.*  Small pieces, longest first, go where they leave the least room.

The plan says for each length which run of pieces goes to which run of
sequences.  Pieces get their number within their length from counts per length
and bucket, so no task sees all pieces of a common length.

The token ids are stored with the pieces, but only the other columns are planned
with.  The ids join their places at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenflow.llm.token_ids import load_vocabulary
from tokenflow.llm.words import byte_slices
from tokenflow.session import stored

GROUPS = 512
SMALL_SHARE = 4

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int, end_token: int = 0) -> DataFrame:
    """Cut every document's tokens, end token included, into pieces of at most ``capacity``.

    Only a document longer than that is cut, and then only its first piece may
    be shorter.  Null text is empty and so one piece, the end token.  Returns
    ``doc_id, piece, start, length, ids``, the ids as little-endian 32-bit numbers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(shared.value)
        end = np.array([end_token], dtype="<u4")
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(1)):
                ids_of_rows = batch.column(0).slice(done, len(texts)).to_pylist()
                done += len(texts)
                rows = []
                for doc_id, text in zip(ids_of_rows, texts.to_pylist()):
                    ids = np.concatenate([vocabulary.encode(text or ""), end])
                    first = len(ids) % capacity or capacity
                    stops = range(first, len(ids) + 1, capacity)
                    for piece, stop in enumerate(stops):
                        start = max(stop - capacity, 0) if piece else 0
                        rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


@dataclass
class Plan:
    """Runs of equal sequences: the ``n``-th piece of a length lies in the run that holds ``n``."""

    capacity: int
    sequences: int = 0
    used: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        """Put the next ``count`` pieces of ``length`` into as many sequences from ``sequence`` on."""
        self.runs.append((length, self.used[length], sequence, offset))
        self.used[length] += count

    def lookup(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted run keys (length, first number) with sequence minus number, and offset."""
        runs = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 4)
        return run_keys(runs[:, 0], runs[:, 1]), runs[:, 2] - runs[:, 1], runs[:, 3]


def run_keys(length: np.ndarray, number: np.ndarray) -> np.ndarray:
    return (length.astype(np.int64) << 46) + number


def group_sizes(counts: dict[int, int], groups: int) -> list[tuple[int, dict[int, int]]]:
    """Linear grouping: ``(size, {length: count})`` per group of about equal piece counts."""
    total = sum(counts.values())
    target = max(1, -(-total // groups))
    out: list[tuple[int, dict[int, int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append((length, {}))
                room = target
            taken = min(left, room)
            members = out[-1][1]
            members[length] = members.get(length, 0) + taken
            left, room = left - taken, room - taken
    return out


def fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The combination of sizes, largest first, that fills a sequence best: ``{size number: copies}``.

    The largest size with pieces left is always part of it, so each call brings
    the end nearer.  The reachable fills are kept as the bits of one integer.
    """
    first = next(i for i, n in enumerate(left) if n)
    mask = (1 << (capacity + 1)) - 1
    reach = 1 << sizes[first]
    steps = []
    for i in range(first, len(sizes)):
        copies = min(left[i] - (i == first), (capacity - sizes[first]) // sizes[i])
        for _ in range(copies):
            grown = reach | (reach << sizes[i]) & mask
            if grown == reach:
                break
            steps.append((i, reach))
            reach = grown
    fill = reach.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int)
    chosen[first] = 1
    for i, before in reversed(steps):
        if not before >> fill & 1:
            chosen[i] += 1
            fill -= sizes[i]
    return chosen


def plan_packing(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> Plan:
    """Plan all pieces, given how many there are of each length."""
    plan = Plan(capacity)
    small = capacity // SMALL_SHARE
    grouped = group_sizes({n: c for n, c in counts.items() if n > small}, groups)
    sizes, members = [size for size, _ in grouped], [dict(m) for _, m in grouped]
    left = [sum(m.values()) for m in members]
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    while any(left):
        chosen = fullest(sizes, left, capacity)
        times = min(left[i] // copies for i, copies in chosen.items())
        for i, copies in chosen.items():
            left[i] -= copies * times
        slots = [i for i, copies in chosen.items() for _ in range(copies)]
        while times:
            # Actual lengths for each slot: the longest left of its group, each
            # for as many sequences as all slots can keep theirs.
            lengths, wanted = [], defaultdict(int)
            for i in slots:
                length = next(n for n, c in members[i].items() if c > wanted.get((i, n), 0))
                wanted[i, length] += 1
                lengths.append((i, length))
            run = min(times, *(members[i][n] // copies for (i, n), copies in wanted.items()))
            offset = 0
            for i, length in lengths:
                plan.place(length, run, plan.sequences, offset)
                members[i][length] -= run
                offset += length
            room[capacity - offset].append((plan.sequences, run))
            plan.sequences += run
            times -= run
    fit_small(plan, {n: c for n, c in counts.items() if n <= small}, room)
    return plan


def fit_small(plan: Plan, counts: dict[int, int], room: dict[int, list[tuple[int, int]]]) -> None:
    """Best fit, longest first, into runs of sequences with equal room; new ones when none fits."""
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            gap = min((g for g, runs in room.items() if g >= length and runs), default=None)
            if gap is None:
                opened = max(1, left * length // plan.capacity)
                room[plan.capacity].append((plan.sequences, opened))
                plan.sequences += opened
                continue
            sequence, run = room[gap].pop()
            taken = min(run, left)
            plan.place(length, taken, sequence, plan.capacity - gap)
            room[gap - length].append((sequence, taken))
            if taken < run:
                room[gap].append((sequence + taken, run - taken))
            left -= taken


def pack_pieces(pieces: DataFrame, capacity: int, buckets: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id, piece, length`` and is read three times, so it should
    be a stored table.  Sequences are filled without gaps from offset 0.
    """
    spark = pieces.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in pieces.columns if c not in ("doc_id", "piece", "length")]
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_bucket").count()
    first = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_packing(counts, capacity).lookup())

    @F.arrow_udf("sequence_id long, offset long")
    def find(length: pa.Array, number: pa.Array) -> pa.Array:
        keys, shift, offset = plan.value
        number = number.to_numpy()
        at = np.searchsorted(keys, run_keys(length.to_numpy(), number), side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(number + shift[at]), pa.array(offset[at])], ["sequence_id", "offset"]
        )

    own = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", *others)
    return (
        dealt.withColumn("_own", F.row_number().over(own) - 1)
        .join(first, ["length", "_bucket"])
        .withColumn("_at", find("length", F.col("_first") + F.col("_own")))
        .select(*pieces.columns, "_at.sequence_id", "_at.offset")
    )


def pack_documents(documents: DataFrame, ranks: bytes, capacity: int = 2048) -> DataFrame:
    """Tokenize, cut and pack all documents.

    Returns one row per piece: ``doc_id, piece, start, length, ids, sequence_id,
    offset``.  The ``ids`` of a sequence's pieces, joined in the order of ``offset``,
    are the sequence; ``numpy.frombuffer(ids, "<u4")`` reads them.  Repeated rows are
    packed as often as they occur.
    """
    pieces = token_pieces(documents, ranks, capacity).withColumn("_row", F.monotonically_increasing_id())
    pieces = stored(documents.sparkSession, pieces, "pieces", compression="zstd")
    placed = pack_pieces(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("_row", "ids"), "_row").select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )
