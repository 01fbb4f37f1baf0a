from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tokenflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received long, tree string, place string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The top of a list of digests and, per leaf, the siblings as (before, after)."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            before = nodes[at - 1] if at % 2 else ""
            after = "" if at % 2 or at + 1 == len(nodes) else nodes[at + 1]
            paths[leaf].append((before, after))
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        places = [at // 2 for at in places]
    return nodes[0], paths


def brute_force(rows):
    groups = defaultdict(dict)
    for row in rows:
        if row[0] is not None:
            group = groups[row[2]]
            group[row[0]] = min(leaf_of(row), group.get(row[0], "~"))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: climb([groups[lang][i] for i in sorted(groups[lang])]) for lang in order}
    root, upper = climb([tops[lang][0] for lang in order]) if order else (None, [])
    result = []
    for row in rows:
        leaf = leaf_of(row)
        if row[0] is None:
            result.append((None, leaf, None, None, None, None, False))
            continue
        subroot, paths = tops[row[2]]
        path = paths[sorted(groups[row[2]]).index(row[0])] + upper[order.index(row[2])]
        folded = leaf_of((*row[:3], row[5], row[4]))
        for before, after in path:
            folded = digest(before + folded + after)
        proof = digest("".join(b + a for b, a in path))
        result.append((row[0], leaf, subroot, root, proof, folded, folded == root))
    return sorted(result, key=str)


def documents():
    """Made-up rows: three sizes of languages, a null and an empty one, odd ids, repeats and gaps."""
    rows = [(i * 3, f"s{i % 4}", "en", i, f"text é {i}", i + (i % 7 == 0), "?", "?") for i in range(400)]
    rows += [(i, None, "de", 5, "x", 5, "?", "?") for i in range(129)]
    rows += [(-(1 << 63), "a", "fr", None, "least", None, "?", "?"), ((1 << 63) - 1, "a", "fr", 1, "", 2, "?", "?")]
    rows += [(1 << 40, "a", "fr", 1, None, 1, "?", "?"), (7, "a", None, 1, "no language", 1, "?", "?")]
    rows += [(7, "a", "", 1, "empty language", 1, "?", "?"), (None, "a", "en", 1, "no id", 1, "?", "?")]
    rows += [(9, "s3", "en", 3, "text é 3", 3, "?", "?"), (9, "s3", "en", 3, "another text", 3, "?", "?")]
    return rows + rows[-2:] + [(None,) * 8]


@pytest.mark.parametrize("count", [0, 1, None])
def test_digests_and_proofs_equal_brute_force(spark, count):
    rows = documents()[:count]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = manifest.verify_documents(table, {"n_chars": "received"}).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows)


def test_unchanged_documents_verify(spark):
    table = spark.createDataFrame([r for r in documents()[:300]], SCHEMA)
    assert manifest.verify_documents(table).where("verified").count() == 300
