from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.rows import ODD_TEXTS, documents
from tokenflow.llm.spelling import document_words, spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    forms = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return sorted(rows)


@pytest.mark.parametrize("letters", ["ab", "aeiou", "éèa×", "abcdefghijklmnopqrstuvwxyz", "日本a_9x"])
def test_variants_equal_brute_force(spark, letters):
    """Random made-up words over few letters have many neighbours; also letters that are not Latin."""
    choose = random.Random(letters)
    vocabulary = ["".join(choose.choices(letters, k=choose.randrange(1, 8))) for _ in range(150)]
    vocabulary += ["letter", "leter", "lettre", "letterr", "lettwr", "betterr", "x" * 300, "x" * 299]
    words = [w for rank, w in enumerate(vocabulary) for _ in range(2 + 400 // (1 + rank % 151))] + [None]
    table = spark.createDataFrame([(w, "?", 1) for w in words], "word string, form string, n int").repartition(3)
    assert sorted(map(tuple, spelling_variants(table).collect())) == brute_force(words)


def test_long_chains_of_forms(spark):
    """Each word is a slip of the next, twice as frequent one."""
    chain = ["a" * (5 + i) for i in range(9)]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2**i)]
    found = {r["word"]: r["root"] for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == dict.fromkeys(chain, chain[-1])


def test_words_of_documents(spark):
    texts = [*ODD_TEXTS, "Ünder ÀÉ×÷ÿŸ don't LOUD-quiet x2y ﬁn"]
    rows = document_words(documents(spark, texts)).collect()
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[i, re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    assert Counter(map(tuple, rows)) == expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
