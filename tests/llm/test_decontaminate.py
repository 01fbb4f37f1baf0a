from __future__ import annotations

import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose, words_of
from tokenflow.llm.decontaminate import WINDOW, find_leaks

ITEMS = "item_id long, text string, score string"


def brute_force(texts, items):
    windows = {}
    for name, text in items:
        words = words_of(text)
        size = min(WINDOW, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[start : start + size]), set()).add(name)
    out = {}
    for number, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for start in range(len(words) - size + 1):
                names = windows.get(tuple(words[start : start + size]))
                if names:
                    hit |= set(range(start, start + size))
                    found |= names
        out[number] = (len(words), sorted(hit), sorted(str(n) for n in found if n is not None))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_equals_brute_force(spark, block_bytes):
    """Whole items, parts of ten words and less, repeats, short items; in one or several blocks."""
    items = [(n, prose(n, 12 + 5 * n)) for n in range(12)]
    items += [(50, "Quick brown fox"), (51, "x"), (52, items[3][1]), (53, None), (54, ""), (None, items[4][1]), items[0]]
    passages = [text.split() for _, text in items[:12]]
    texts = [*ODD_TEXTS, *[prose(100 + n, 50) for n in range(5)]]
    texts += [f"{prose(n, 30)} {' '.join(p[2:12]).upper()} {prose(n, 9)}, {' '.join(p[:9])}" for n, p in enumerate(passages)]
    texts += ["a quick, BROWN fox fox", " ".join(passages[2] + passages[3] + passages[2]), prose(7, 30_000)]
    leaks = find_leaks(documents(spark, texts), spark.createDataFrame([(*i, "?") for i in items], ITEMS), block_bytes=block_bytes)
    got = {}
    for r in leaks.collect():
        hit = [w for a, b in zip(r["starts"], r["stops"]) for w in range(a, b)]
        got[r["doc_id"]] = (r["n_words"], hit, r["items"])
    assert got == brute_force(texts, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], ITEMS)
    assert find_leaks(documents(spark, []), none).count() == 0
    assert find_leaks(documents(spark, ["some words"]), none).first()["starts"] == []


def test_many_equal_items_in_a_text_that_repeats_them(spark):
    """The cost is the items plus the matches, not one times the other."""
    items = spark.createDataFrame([(n, "Yes", "?") for n in range(10_000)], ITEMS)
    found = find_leaks(documents(spark, ["yes " * 200_000, "no"]), items).orderBy("doc_id").collect()
    assert (found[0]["starts"], found[0]["stops"], len(found[0]["items"])) == ([0], [200_000], 10_000)
    assert found[1]["items"] == []
