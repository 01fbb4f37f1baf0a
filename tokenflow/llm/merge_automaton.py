"""Encoding and decoding byte-level BPE with the automaton of its merges.

The automaton reads tokens.  Its paths are exactly the sequences that merging
bytes pair by pair can produce, so among all ways to cut a word into tokens
there is one path, and that path is the word's encoding.  No merge is replayed.

It grows merge by merge.  At first every byte may follow every byte.  The gadget
of the merge ``a + b -> c`` then

* removes the arc ``b`` after ``a``, since this pair is always joined, and
* adds the arc ``c`` wherever ``a`` could stand, and after ``c`` what could follow ``b``.

Written out, 50,000 merges would have billions of arcs.  So a gadget is kept as one
entry per table: the arc it removed, and of which parts and when it made its token.
Whether an arc exists is read off by going back through the gadgets of both tokens;
arcs that were looked up once are kept.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tokenflow.llm.words import byte_slices

MAX_ARCS = 1 << 19
MAX_WORDS = 3 << 17


class MergeAutomaton:
    """The automaton of ``merges``, pairs of tokens in order of rank; every byte has a token.

    Without ``merges`` they follow from the ids, if those are in order of rank: what a
    token was joined from is its encoding by the merges before it.
    """

    def __init__(self, ids: dict[bytes, int], merges: Iterable[tuple[bytes, bytes]] | None = None):
        size = max(ids.values()) + 1
        self.made, self.first, self.last = [0] * size, [0] * size, [0] * size
        self.removed: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.steps = 0
        self.ids: dict[bytes, int] = {}
        # The longest token for every four bytes that a token can begin with.
        self.reach: dict[bytes, int] = {}
        for token, i in ids.items():
            if len(token) == 1:
                self._add_token(token, i)
        for a, b in self._merges_of(ids) if merges is None else merges:
            if a in self.ids and b in self.ids and self._find_arc(self.ids[a], self.ids[b]):
                self._add_token(a + b, ids[a + b])
                self._add_gadget(ids[a], ids[b], ids[a + b])

    def _merges_of(self, ids: dict[bytes, int]) -> Iterator[tuple[bytes, bytes]]:
        names = {i: token for token, i in ids.items()}
        for i in sorted(names):
            if len(names[i]) > 1:
                a, b = self.encode(names[i])
                yield names[a], names[b]

    def _add_token(self, token: bytes, i: int) -> None:
        self.ids[token] = i
        if len(token) > 3:
            self.reach[token[:4]] = max(len(token), self.reach.get(token[:4], 3))

    def _add_gadget(self, a: int, b: int, c: int) -> None:
        """Put the token ``c`` in the place of ``a`` and ``b``.

        A merge whose parts never meet, since earlier merges always take one of them, adds nothing.
        """
        if self.made[c]:
            raise ValueError(f"two merges make the token {c}")
        self.steps += 1
        self.removed[a, b], self.arcs[a, b] = self.steps, False
        self.made[c], self.first[c], self.last[c] = self.steps, a, b

    def _find_arc(self, before: int, after: int) -> bool:
        """Whether ``after`` may follow ``before``: undo the later gadget of both until two bytes are left.

        Of a removed arc only those gadgets count that came before the token was made.
        A run of equal tokens is joined from the left: the pair that a token begins with is
        removed in the very step that makes it, the pair that one ends with is not.
        """
        step = self.steps
        while True:
            if self.removed.get((before, after), step + 1) <= step:
                return False
            if not self.made[before] and not self.made[after]:
                return True
            if self.made[after] >= self.made[before]:
                step, after = self.made[after], self.first[after]
            else:
                step, before = self.made[before] - 1, self.last[before]

    def may_follow(self, before: int, after: int) -> bool:
        arc = self.arcs.get((before, after))
        if arc is None:
            if len(self.arcs) >= MAX_ARCS:
                self.arcs.clear()
            arc = self.arcs[before, after] = self._find_arc(before, after)
        return arc

    def encode(self, word: bytes) -> list[int]:
        """The token path that spells ``word``.

        At most one path leads to any place in a word, so places are visited once even
        though the longest token is tried first and given up where the path ends.
        """
        find, reach, arcs = self.ids.get, self.reach, self.arcs
        path, starts = [], []
        start, last, length = 0, None, len(word)
        end = min(length, reach.get(word[:4], 3))
        while start < length:
            while end > start:
                token = find(word[start:end])
                if token is not None:
                    arc = last is None or arcs.get((last, token))
                    if arc or (arc is None and self.may_follow(last, token)):
                        break
                end -= 1
            if end > start:
                path.append(token)
                starts.append(start)
                start, last = end, token
                end = min(length, start + reach.get(word[start : start + 4], 3))
            else:
                path.pop()
                last = path[-1] if path else None
                start, end = starts.pop(), start - 1
        return path


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it is visible, else one from U+0100 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


# Letters and digits that Unicode 16 added, as hexadecimal code points; Python's tables may be older.
NEW_LETTERS = (
    "1c89-1c8a a7cb-a7cd a7da-a7dc 105c0-105f3 10d4a-10d65 10d6f-10d85 10ec2-10ec4 11380-11389 1138b-1138b "
    "1138e-1138e 11390-113b5 113b7-113b7 113d1-113d1 113d3-113d3 11bc0-11be0 13460-143fa 16100-1611d 16d40-16d6c "
    "18cff-18cff 1e5d0-1e5ed 1e5f0-1e5f0"
)
NEW_DIGITS = "10d40-10d49 116d0-116e3 11bf0-11bf9 16130-16139 16d70-16d79 1ccf0-1ccf9 1e5f1-1e5fa"


def _class_of(kind: str, new: str, end: int) -> str:
    """The characters of a Unicode category below ``end``, as ranges of a regular expression's character class."""
    inside = np.zeros(sys.maxunicode + 2, np.int8)
    inside[1:] = [unicodedata.category(chr(c))[0] == kind for c in range(sys.maxunicode + 1)]
    for low, high in (span.split("-") for span in new.split()):
        inside[int(low, 16) + 1 : int(high, 16) + 2] = 1
    edges = np.flatnonzero(np.diff(np.append(inside[: end + 1], 0)))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2))


@lru_cache(maxsize=2)
def word_pattern(end: int = sys.maxunicode + 1) -> re.Pattern:
    """Words that no token crosses: endings after an apostrophe, letters, digits, other signs, white space.

    The pattern is right for texts whose characters all lie below ``end``.
    """
    letters, digits = _class_of("L", NEW_LETTERS, end), _class_of("N", NEW_DIGITS, end)
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{digits}]+| ?[^{space}{letters}{digits}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


has_rare_characters = re.compile("[\U00010000-\U0010ffff]").search


def split_words(text: str) -> list[str]:
    """The words of ``text``; together they are the whole text.

    Character classes without the rare characters beyond U+FFFF are three times as fast.
    """
    return word_pattern(sys.maxunicode + 1 if has_rare_characters(text) else 1 << 16).findall(text)


class Vocabulary(dict):
    """Encodes and decodes whole texts; as a dictionary it holds the ids of words met lately.

    ``definition`` is the content of a tokenizer's JSON file with byte-level BPE.
    """

    def __init__(self, definition: bytes):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        content = json.loads(definition)
        letters = _byte_letters()
        model = content["model"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.labels = {i: bytes(letters[c] for c in t) for t, i in model["vocab"].items() if t not in special}
        ids = {label: i for i, label in self.labels.items()}
        self.automaton = MergeAutomaton(ids, (tuple(bytes(letters[c] for c in t) for t in pair) for pair in pairs))
        self.labels |= {i: t.encode() for t, i in special.items()}
        self.special = {t: np.int32(i).tobytes() for t, i in special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def __missing__(self, word: str) -> bytes:
        """Encode a new word.  When the dictionary is full, its words move to ``earlier`` and
        come back one by one as they are met again; those that are not go with the next move."""
        if len(self) >= MAX_WORDS:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(word)
        if ids is None:
            ids = array("i", self.automaton.encode(word.encode())).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each; special strings in it become their own token."""
        ids = []
        for part in self.marks.split(text) if self.special else [text]:
            ids += [self.special[part]] if part in self.special else map(self.__getitem__, split_words(part))
        return b"".join(ids)

    def decode(self, ids: Sequence[int]) -> str:
        """The text that the arcs of a token path spell; unknown ids are left out."""
        return b"".join(map(self.labels.get, ids, repeat(b""))).decode(errors="replace")


@lru_cache(maxsize=2)
def load_vocabulary(definition: bytes) -> Vocabulary:
    """One automaton per worker process serves all its batches."""
    return Vocabulary(definition)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The token ids of every text; null counts as empty."""
    encoded = [vocabulary.encode(text or "") for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, encoded)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The text of every list of token ids; null gives an empty text."""
    bounds = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
    flat = ids.flatten().fill_null(-1).to_numpy()
    return pa.array([vocabulary.decode(flat[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())


def text_codec(spark: SparkSession, path: str | None = None) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Two column functions: text to its token ids, and token ids to their text.

    ``path`` is read once here and sent to the tasks; by default it is
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(definition.value)
        parts = [encode_texts(some, vocabulary) for some in byte_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, load_vocabulary(definition.value))

    return encode, decode
