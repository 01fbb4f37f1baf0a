from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, prose
from tokenflow.llm.merge_automaton import MergeAutomaton, load_vocabulary, text_codec

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with special strings, white space and characters that tokenizers treat in a special way.
TRICKY = [*ODD_TEXTS, "x<|endoftext|>y <|endoftext|>", " a  b   c\n d\n\n e  ", "it's 12 3²½ we'll 'sx", "　 x\x85\x1c", "𐐀𐐁 𖄀 𞥐 é ́a", "日本 �"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, "rb") as file:
        return load_vocabulary(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def merged(word, merges):
    """Merge by merge, the earliest rank and leftmost pair first."""
    parts = [word[i : i + 1] for i in range(len(word))]
    while pairs := [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(5))
def test_paths_equal_replayed_merges(seed):
    """On small made-up merge lists, every word over three letters has the path that merging gives."""
    choose = random.Random(seed)
    tokens, merges = [b"a", b"b", b"c"], []
    while len(merges) < 25:
        pair = choose.choice(tokens), choose.choice(tokens)
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    automaton = MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)
    for _ in range(2000):
        word = bytes(choose.choices(b"abc", k=choose.randrange(14)))
        assert [tokens[i] for i in automaton.encode(word)] == merged(word, merges)


def test_ids_equal_the_library(vocabulary, library):
    choose = random.Random(1)
    alphabets = ["aab", "ab ", "  \n", "the ", "=-", "étà ", "0123", "abcdefghij klmnopqrstuvwxyz", "　 \xa0", "日本語テ𐐀"]
    texts = ["".join(choose.choices(choose.choice(alphabets), k=choose.randrange(60))) for _ in range(3000)]
    for text in [*texts, *filter(None, TRICKY), prose(1, 5000)]:
        ids = np.frombuffer(vocabulary.encode(text), np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert vocabulary.decode(ids) == text


@pytest.mark.parametrize("run", [" ", "a", "-", "ab"])
def test_very_long_words(vocabulary, library, run):
    text = run * 200_000 + "x"
    assert np.frombuffer(vocabulary.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_columns(spark, library):
    """Null counts as empty; unknown and missing ids decode to nothing."""
    texts = [*TRICKY, prose(2, 30_000)]
    encode, decode = text_codec(spark, PATH)
    rows = documents(spark, texts).select("doc_id", encode("text").alias("ids")).select("*", decode("ids").alias("text"))
    for row in rows.collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert hashlib.sha256(row["text"].encode()).digest() == hashlib.sha256(text.encode()).digest()
    odd = spark.createDataFrame([([72, -1, None, 99_999],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in odd.select(decode("ids")).collect()] == ["i", "", ""]
    assert documents(spark, []).select(encode("text")).count() == 0
