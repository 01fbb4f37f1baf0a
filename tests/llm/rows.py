"""Small made-up documents for the tests, odd ones included."""

from __future__ import annotations

import random
import re

WORDS = "river stone cloud paper lamp green seven walk under maple quiet signal harbor window candle north".split()

# Made-up texts that stress parsing: empty, white space only, control and non-Latin characters.
ODD_TEXTS = [None, "", "   \n ", "x", "ÀÉ ÎÕ àé", "日本 語 テスト", "a\x00b\tc", "!!! ??? ...", "Stone stone STONE stone stone stone"]

SCHEMA = "doc_id long, text string, score string, items string, length string"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(words))


def documents(spark, texts, first: int = 0):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(first + i, text, "?", "?", "?") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
