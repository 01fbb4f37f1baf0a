"""Toxicity classifier: a factorization machine over hashed terms.

A linear model adds up the weights of single words.  A factorization machine
also gives each word a small vector and adds the inner products of all pairs
present, so it can learn that an insult next to a group's name is worse than
the two apart, even for pairs it never saw together.

Terms are words and the beginnings of long words, so that an inflected form
never seen before still counts; they are hashed into a fixed space.  Terms that
do not differ between the classes beyond chance are left out, so that a single
insult still counts in a text of twenty thousand words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.labels import MAX_TRAINING_DOCUMENTS, training_documents
from tokenflow.llm.quality import sigmoid
from tokenflow.llm.words import byte_slices, word_and_stem_hashes

HASH_SPACE = 1 << 22
# A longer word also counts by its first bytes.
STEM_BYTES = 8
MAX_TERMS = 4096
# A term stays if its likelihood ratio is this unlikely by chance (one in 100,000).
LEAST_RATIO = 19.5


def present_terms(texts: pa.Array, slots: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashed terms per text as ``(text number, term)`` in text order.

    Given a slot for every term of the hash space, the slots stand in place of
    the terms; terms with a negative slot are left out.
    """
    start = 0
    for part in byte_slices(texts):
        pairs = [np.zeros(0, dtype=np.int64)]
        for owner, hashes in word_and_stem_hashes(part, STEM_BYTES):
            term = (hashes % np.uint64(HASH_SPACE)).astype(np.int64)
            if slots is not None:
                term = slots[term]
                owner, term = owner[term >= 0], term[term >= 0]
            pairs.append(owner * HASH_SPACE + term)
        distinct = np.unique(np.concatenate(pairs))
        yield distinct // HASH_SPACE + start, distinct % HASH_SPACE
        start += len(part)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, HASH_SPACE), dtype=np.int64)
    for batch in batches:
        label = batch.column(1).to_numpy()
        for owner, term in present_terms(batch.column(0)):
            for side in (0, 1):
                counts[side] += np.bincount(term[label[owner] == side], minlength=HASH_SPACE)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["term", "n0", "n1"])


def telling_terms(sample: DataFrame) -> np.ndarray:
    """The at most ``MAX_TERMS`` hashed terms whose presence differs most between the classes."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return np.zeros(0, dtype=np.int64)
    total0, total1 = sizes[0], sizes[1]

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n0, n1 = F.col("n0"), F.col("n1")
    share0, share1 = total0 / (total0 + total1), total1 / (total0 + total1)
    here, elsewhere = n0 + n1, F.lit(total0 + total1) - n0 - n1
    ratio = 2 * (
        part(n0, here * share0)
        + part(n1, here * share1)
        + part(total0 - n0, elsewhere * share0)
        + part(total1 - n1, elsewhere * share1)
    )
    kept = (
        sample.mapInArrow(_class_counts, "term long, n0 long, n1 long")
        .groupBy("term")
        .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        .select("term", ratio.alias("ratio"))
        .where(F.col("ratio") >= LEAST_RATIO)
        .orderBy(F.desc("ratio"), "term")
        .limit(MAX_TERMS)
    )
    return np.sort(np.array([r["term"] for r in kept.collect()], dtype=np.int64))


@dataclass
class FactorizationMachine:
    """Bias, one weight and one short vector per kept term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def kept(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return kept_terms(texts, self.terms)

    def logits(self, owner: np.ndarray, slots: np.ndarray, count: int) -> np.ndarray:
        """Bias + single weights + half of (squared sum - sum of squares) of the vectors."""
        out = self.bias + np.bincount(owner, self.weights[slots], count)
        for factor in self.factors.T:
            value = factor[slots]
            out += 0.5 * (np.bincount(owner, value, count) ** 2 - np.bincount(owner, value**2, count))
        return out

    def score(self, texts: pa.Array) -> pa.Array:
        owner, slots = self.kept(texts)
        return pa.array(sigmoid(self.logits(owner, slots, len(texts))), pa.float64())


def kept_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, slot)`` of the known terms present in each text."""
    place = np.full(HASH_SPACE, -1, dtype=np.int32)
    place[terms] = np.arange(len(terms), dtype=np.int32)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)), *present_terms(texts, place)]
    return np.concatenate([owner for owner, _ in found]), np.concatenate([slot for _, slot in found])


def train_machine(
    terms: np.ndarray,
    rows: list[np.ndarray],
    labels: np.ndarray,
    factors: int = 8,
    epochs: int = 30,
    seed: int = 1,
) -> FactorizationMachine:
    """Fit by AdaGrad on the log loss; ``rows`` holds the slots present per document."""
    random = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = FactorizationMachine(
        terms,
        float(np.log(share / (1 - share))),
        np.zeros(len(terms)),
        random.normal(0, 0.05, (len(terms), factors)),
    )
    if not len(terms):
        return machine
    bias_seen, weight_seen, factor_seen = 1e-8, np.full(len(terms), 1e-8), np.full((len(terms), factors), 1e-8)
    lengths = np.array([len(r) for r in rows])
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), 128):
            at = order[start : start + 128]
            owner = np.repeat(np.arange(len(at)), lengths[at])
            slots = np.concatenate([rows[i] for i in at])
            error = (sigmoid(machine.logits(owner, slots, len(at))) - labels[at]) / len(at)
            sums = np.zeros((len(at), factors))
            np.add.at(sums, owner, machine.factors[slots])
            slope = error[owner]
            weight_slope = np.bincount(slots, slope, len(terms)) + 1e-4 * machine.weights / len(at)
            factor_slope = 1e-4 * machine.factors / len(at)
            np.add.at(factor_slope, slots, slope[:, None] * (sums[owner] - machine.factors[slots]))
            bias_seen += error.sum() ** 2
            weight_seen += weight_slope**2
            factor_seen += factor_slope**2
            machine.bias -= 0.1 * error.sum() / bias_seen**0.5
            machine.weights -= 0.1 * weight_slope / np.sqrt(weight_seen)
            machine.factors -= 0.05 * factor_slope / np.sqrt(factor_seen)
    return machine


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = MAX_TRAINING_DOCUMENTS
) -> FactorizationMachine:
    """Learn from at most ``limit`` labelled documents outside the held-out fifth.

    Without labelled documents the score is one half everywhere; with one class
    only it is that class's smoothed share.
    """
    sample = training_documents(documents, labels, label, limit).select("text", F.col("label").cast("int"))
    terms = telling_terms(sample)
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, slot = kept_terms(batch.column(0), shared.value)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(batch)))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slot, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], ["x", "y"])

    table = sample.mapInArrow(slots, "x array<int>, y int").toPandas()
    rows = sorted(zip(table["x"], table["y"]), key=lambda r: (r[1], len(r[0]), tuple(r[0])))
    return train_machine(terms, [np.asarray(x, dtype=np.int64) for x, _ in rows], np.array([y for _, y in rows], float))


def toxicity_score(documents: DataFrame, model: FactorizationMachine) -> Callable[[Column], Column]:
    """A column function: text to the probability (0 to 1) that it is toxic.

    Null and empty texts are scored like a text without known terms.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return shared.value.score(texts)

    return score
