"""Quality classifier on random-indexing word vectors.

1.  *Random indexing.*  Every word owns a fixed sparse vector of ones and minus
    ones, a function of its hash.  A word's vector is the sum of the fixed
    vectors of its neighbours over the whole corpus: words used alike get
    vectors alike, without a co-occurrence matrix.  Words share a table of
    fixed size by hash, so the table (a few megabytes) is the same size for any
    corpus.  The sums are whole numbers and so do not depend on task order.
2.  *Pooling.*  A document is the mean vector of its words next to the mean
    vector of its token shapes (``Aa,``, ``A!``, ``0.0``), which tell prose from
    tables, shouting and symbol noise.
3.  *Network.*  Two layers trained with numpy on a bounded sample of labelled
    documents; a temperature fitted on documents kept from training turns its
    output into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.labels import MAX_TRAINING_DOCUMENTS, training_documents
from tokenflow.llm.words import byte_slices, mix, shape_hashes, word_hashes

TABLE_WORDS = 1 << 14
DIMENSIONS = 32
NEIGHBOURS = 2
REPEATED = TABLE_WORDS - 1


def index_vectors() -> np.ndarray:
    """Per word slot, the four places of its fixed vector that are not zero.

    The first two hold a one, the others a minus one.
    """
    slots = np.arange(TABLE_WORDS, dtype=np.uint64)[:, None] * np.uint64(DIMENSIONS)
    return np.argsort(mix(slots + np.arange(1, DIMENSIONS + 1, dtype=np.uint64)), axis=1)[:, :4]


def word_slots(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table slots of the words, then of the token shapes, each with text bounds.

    A word that repeats the one before it in its text takes a slot of its own.
    """
    for salt, hashes_of in ((0, word_hashes), (1, shape_hashes)):
        hashes, bounds = hashes_of(texts)
        slots = (mix(hashes + np.uint64(salt)) % np.uint64(REPEATED)).astype(np.int32)
        if not salt:
            repeats = np.zeros(len(hashes), dtype=bool)
            repeats[1:] = hashes[1:] == hashes[:-1]
            repeats[bounds[:-1][bounds[:-1] < len(hashes)]] = False
            slots[repeats] = REPEATED
        yield slots, bounds


def neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per partition and word slot, the summed fixed vectors of its neighbours."""
    places = index_vectors().T.astype(np.int32)
    size = TABLE_WORDS * DIMENSIONS
    sums = np.zeros(size, dtype=np.int64)
    for batch in batches:
        for texts in byte_slices(batch.column(0)):
            for slots, bounds in word_slots(texts):
                owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
                for step in range(1, NEIGHBOURS + 1):
                    same = owner[step:] == owner[:-step]
                    later, earlier = slots[step:][same], slots[:-step][same]
                    for word, neighbour in ((later, earlier), (earlier, later)):
                        start = word * DIMENSIONS
                        for sign, place in zip((1, 1, -1, -1), places):
                            sums += sign * np.bincount(start + place[neighbour], minlength=size)
    sums = sums.reshape(TABLE_WORDS, DIMENSIONS).T
    used = np.flatnonzero(sums.any(axis=0))
    columns = [pa.array(used, pa.int32())] + [pa.array(s[used]) for s in sums]
    yield pa.RecordBatch.from_arrays(columns, ["slot", *(f"d{d}" for d in range(DIMENSIONS))])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit-length word vectors, centred, from the words of all documents."""
    names = [f"d{d}" for d in range(DIMENSIONS)]
    schema = "slot int, " + ", ".join(f"{n} long" for n in names)
    sums = (
        documents.select("text")
        .mapInArrow(neighbour_sums, schema)
        .groupBy("slot")
        .agg(*(F.sum(n).alias(n) for n in names))
        .toArrow()
    )
    table = np.zeros((TABLE_WORDS, DIMENSIONS))
    if sums.num_rows:
        table[sums["slot"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return (table - table.mean(axis=0)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: mean word vector, mean shape vector and the two counts."""
    parts = []
    for slots, bounds in word_slots(texts):
        counts = np.diff(bounds)
        means = np.zeros((len(counts), vectors.shape[1]), dtype=np.float32)
        if len(slots):
            means[counts > 0] = np.add.reduceat(vectors[slots], bounds[:-1][counts > 0])
        parts += [means / np.maximum(counts, 1)[:, None], np.log1p(counts)[:, None] / 5]
    return np.hstack(parts).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Network:
    """Two layers and a temperature over standardised inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        hidden = np.maximum(((rows - self.mean) / self.scale) @ first + first_bias, 0)
        return hidden @ second + second_bias

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(rows) / self.temperature)


def train_network(
    rows: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 1
) -> Network:
    """Fit by Adam on four fifths of the rows, then the temperature on the rest.

    Without rows the probability is one half everywhere; with one class only it
    is that class's smoothed share.
    """
    width = rows.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    network = Network(np.zeros(width), np.ones(width), [])
    if len(np.unique(labels)) < 2:
        flat = [np.zeros((width, hidden)), np.zeros(hidden), np.zeros(hidden), np.log(share / (1 - share))]
        network.weights = flat
        return network
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    kept, training = order[: len(rows) // 5], order[len(rows) // 5 :]
    network.mean, network.scale = rows[training].mean(axis=0), rows[training].std(axis=0) + 1e-6
    weights = [
        random.normal(0, width**-0.5, (width, hidden)),
        np.zeros(hidden),
        random.normal(0, hidden**-0.5, hidden),
        np.zeros(1),
    ]
    inputs = (rows - network.mean) / network.scale
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        random.shuffle(training)
        for start in range(0, len(training), 64):
            at = training[start : start + 64]
            x = inputs[at]
            active = np.maximum(x @ weights[0] + weights[1], 0)
            error = (sigmoid(active @ weights[2] + weights[3]) - labels[at]) / len(at)
            back = np.outer(error, weights[2]) * (active > 0)
            gradients = [
                x.T @ back + 1e-3 * weights[0],
                back.sum(axis=0),
                active.T @ error + 1e-3 * weights[2],
                np.array([error.sum()]),
            ]
            step += 1
            for w, g, m, v in zip(weights, gradients, first_moments, second_moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 2e-3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network.weights = weights
    if len(kept):
        logits, truth = network.logits(rows[kept]), labels[kept]

        def loss(temperature: float) -> float:
            p = np.clip(sigmoid(logits / temperature), 1e-7, 1 - 1e-7)
            return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

        network.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return network


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> pa.Array:
        parts = [self.network.probabilities(pool(part, self.vectors)) for part in byte_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())


def fit_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", limit: int = MAX_TRAINING_DOCUMENTS
) -> QualityModel:
    """Word vectors from all of ``documents``, the network from at most ``limit`` labelled ones."""
    vectors = word_vectors(documents)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in byte_slices(batch.column(0)):
                rows = pool(texts, shared.value)
                part = batch.column(1).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float32())), part], ["x", "y"])
                start += len(texts)

    sample = training_documents(documents, labels, label, limit).select("text", F.col("label").cast("int"))
    table = sample.mapInArrow(pooled, "x array<float>, y int").toArrow()
    width = 2 * (DIMENSIONS + 1)
    rows = table["x"].combine_chunks().flatten().to_numpy() if table.num_rows else np.zeros(0, np.float32)
    rows, truth = rows.reshape(-1, width), table["y"].to_numpy().astype(float)
    order = np.lexsort([*rows.T, truth])
    return QualityModel(vectors, train_network(rows[order], truth[order]))


def quality_score(documents: DataFrame, model: QualityModel) -> Callable[[Column], Column]:
    """A column function: text to the probability (0 to 1) that it is good.

    Null and empty texts are scored like a text without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return shared.value.score(texts)

    return score
