"""Held-out accuracy of the text classifiers, and their defined results for odd input."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from tokenflow.llm import quality, toxicity

LABELS = "doc_id long, quality int, toxic int, text string"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def scores(docs, column):
    return {r["doc_id"]: r["p"] for r in docs.select("doc_id", column("text").alias("p")).collect()}


def test_quality_separates_prose_from_noise(spark):
    # Made-up low-quality text: shouting with symbols.
    texts = [prose(n, 60) if n % 3 else prose(n, 60).upper().replace(" ", "!! ") for n in range(400)]
    docs = documents(spark, [*texts, *ODD_TEXTS])
    rows = [(n, int(n % 3 > 0), None, "?") for n in range(400)]
    labels = spark.createDataFrame([*rows, rows[0], (401, None, None, "?")], LABELS)
    got = scores(docs, quality.quality_score(docs, quality.fit_quality(docs, labels)))
    assert len(got) == 400 + len(ODD_TEXTS) and all(0 <= p <= 1 for p in got.values())
    test = [n for n in range(400) if held_out(n)]
    assert sum((got[n] >= 0.5) == (n % 3 > 0) for n in test) >= 0.97 * len(test)


def test_a_text_is_read_alike_beside_any_other():
    """Also if it begins with the word that the one before it ends with."""
    texts = ["service was great", "great great food", "", None, "food", "food and service", "service"]
    alone = [[slots.tolist() for slots, _ in quality.word_slots(pa.array([t], pa.string()))] for t in texts]
    for kind, (slots, bounds) in enumerate(quality.word_slots(pa.array(texts))):
        assert [slots[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [one[kind] for one in alone]


def test_toxicity_learns_word_pairs(spark):
    """Toxic is an insult together with a group, neither alone: made-up words stand for both."""
    chosen = random.Random(5)
    texts, toxic = [], []
    for n in range(1500):
        insult, group = chosen.random() < 0.5, chosen.random() < 0.5
        texts.append(prose(n, 20) + " zonk" * insult + " filler " + "blorbs" * group)
        toxic.append(int(insult and group))
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([(n, None, t, "?") for n, t in enumerate(toxic)], LABELS)
    model = toxicity.fit_toxicity(docs, labels)
    got = scores(docs, toxicity.toxicity_score(docs, model))
    test = [n for n in range(1500) if held_out(n)]
    assert sum((got[n] >= 0.5) == bool(toxic[n]) for n in test) >= 0.97 * len(test)
    assert all(p < 0.5 for n, p in got.items() if n >= 1500)


@pytest.mark.parametrize("label, expected", [(None, 0.5), (1, 0.8)])
def test_too_few_classes_give_a_flat_score(spark, label, expected):
    docs = documents(spark, ["some text here", None, "other"])
    ids = [n for n in range(10) if not held_out(n)][:3]
    docs = docs.unionByName(documents(spark, ["more"] * 10, 0)).where("text = 'more' or text is null")
    labels = spark.createDataFrame([(n, label, label, "?") for n in ids], LABELS)
    for fit, column in ((quality.fit_quality, quality.quality_score), (toxicity.fit_toxicity, toxicity.toxicity_score)):
        got = set(round(p, 6) for p in scores(docs, column(docs, fit(docs, labels))).values())
        assert len(got) == 1 and abs(got.pop() - expected) < 0.05


def test_no_documents(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], LABELS)
    assert scores(docs, quality.quality_score(docs, quality.fit_quality(docs, labels))) == {}
    assert scores(docs, toxicity.toxicity_score(docs, toxicity.fit_toxicity(docs, labels))) == {}
