from __future__ import annotations

from itertools import combinations

import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose, words_of
from tokenflow.llm import near_duplicates as nd
from tokenflow.llm.components import components


def grams(text):
    words = words_of(text)
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(texts):
    sets = [grams(t) for t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9:
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (root[i], links[i]) for i in range(len(texts))}


def changed(text, places):
    words = text.split()
    for place in places:
        words[place] = f"changed{place}"
    return " ".join(words)


@pytest.mark.parametrize("block", [3, 1 << 10])
def test_links_and_classes_equal_brute_force(spark, monkeypatch, block):
    """Also when a family of near copies is cut into blocks of a few texts."""
    monkeypatch.setattr(nd, "BLOCK_TEXTS", block)
    base = prose(1, 200)
    chain = [changed(base, range(0, 7 * n, 7)) for n in range(9)]
    copies = [changed(prose(2, 150), [n]) for n in range(12)] + [prose(2, 150)] * 4
    texts = [*ODD_TEXTS, *chain, *copies, *[prose(n, 80) for n in range(3, 20)], "x", prose(3, 20_000), prose(3, 20_000)]
    rows = nd.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == brute_force(texts)
    assert len(rows) == len(texts)


def test_missing_and_shared_ids(spark):
    """Only real copies go; texts without an id or under one id are compared and kept like others."""
    a, b, c, d, e = (prose(n, 100) for n in range(50, 55))
    rows = [(None, a), (None, changed(a, [3])), (None, b), (7, c), (7, d), (7, d), (8, changed(c, [5])), (None, changed(d, [5])), (9, e), (None, None), (10, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, nd.near_duplicates(table).collect()), key=str)
    expected = [(None, None, 1)] * 2 + [(None, None, 0)] * 2 + [(7, 7, 1), (8, 7, 1), (7, 7, 2), (7, 7, 2), (None, 7, 2), (9, 9, 0), (10, 10, 0)]
    assert got == sorted(expected, key=str)
    kept = [tuple(r) for r in nd.one_of_each_class(table).collect()]
    first = next(r for r in kept if r[1] in (a, changed(a, [3])))
    assert sorted(kept, key=str) == sorted([first, (None, b), (7, c), (7, d), (9, e), (None, None), (10, "")], key=str)


def test_no_documents(spark):
    assert nd.near_duplicates(documents(spark, [])).count() == 0


def test_bands_reach_the_recall():
    bands, rows = nd.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= nd.MAX_HASHES


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 100), (200, 201), (201, 200)], "x long, y long")
    found = {r["a"]: r["b"] for r in components(edges).collect()}
    assert found == {**{n: 0 for n in range(1, 61)}, 201: 200}
