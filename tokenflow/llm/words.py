"""Hashing the words of whole Arrow text columns with numpy.

A word is a run of ASCII letters (case ignored), digits and non-ASCII
characters.  In UTF-8 every byte of a non-ASCII character is 0x80 or more, so
words can be found and hashed on the raw bytes, without a Python object per
word.  Texts are worked through in pieces of about a megabyte, so memory does
not grow with the longest text beyond eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C13
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_GRAM_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking value per byte; zero marks bytes outside words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    codes = np.arange(256)
    in_word = (codes >= 0x80) | ((codes >= 0x30) & (codes <= 0x39))
    in_word |= ((codes | 0x20) >= 0x61) & ((codes | 0x20) <= 0x7A) & (codes < 0x80)
    return np.where(in_word, values, np.uint64(0))


def _byte_kinds() -> np.ndarray:
    """Kind of each byte: white space, lower case, upper case, digit, or itself."""
    kinds = np.arange(256, dtype=np.uint8)
    kinds[[9, 10, 11, 12, 13]] = ord(" ")
    kinds[ord("a") : ord("z") + 1] = ord("a")
    kinds[0x80:] = ord("a")
    kinds[ord("A") : ord("Z") + 1] = ord("A")
    kinds[ord("0") : ord("9") + 1] = ord("0")
    return kinds


_VALUES = _byte_values()
_KINDS = _byte_kinds()
_KIND_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_INVERSE)) | np.uint64(1)
_KIND_VALUES[ord(" ")] = 0
_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < length:
        size = max(length, PIECE_BYTES + 1)
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of each text in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _cut(values: np.ndarray, start: int) -> int:
    """End of the piece that begins at ``start``: after a byte outside words, or at the end."""
    stop = start + PIECE_BYTES
    while stop < len(values):
        gaps = np.flatnonzero(values[stop - PIECE_BYTES // 2 : stop] == 0)
        if len(gaps):
            return int(stop - PIECE_BYTES // 2 + gaps[-1] + 1)
        stop += PIECE_BYTES // 2
    return len(values)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, in order.

    Returns ``(hashes, bounds)``: the words of text ``i`` are
    ``hashes[bounds[i]:bounds[i + 1]]``.  Null and empty texts have no words.
    """
    data, text_bounds = text_bytes(texts)
    return run_hashes(_VALUES[data], text_bounds)


def shape_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``word_hashes`` for the written shape of each space-separated token.

    A shape keeps the kinds of characters and drops their number: ``Hello,``
    and ``World,`` share one, ``HELLO!!!`` has another.
    """
    data, text_bounds = text_bytes(texts)
    kinds = _KINDS[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[text_bounds[:-1][text_bounds[:-1] < len(data)]] = True
    places = np.concatenate([[0], np.cumsum(keep)])
    return run_hashes(_KIND_VALUES[kinds[keep]], places[text_bounds])


@dataclass
class Runs:
    """The runs of non-zero byte values in one piece of a text column."""

    sums: np.ndarray
    down: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    start: int

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``begin`` to before ``end``, wherever in the piece they stand."""
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin])


def find_runs(values: np.ndarray, text_bounds: np.ndarray) -> Iterator[Runs]:
    """Every run of non-zero byte values that lies within one text, piece by piece."""
    firsts = np.zeros(len(values) + 1, dtype=bool)
    firsts[text_bounds] = True
    start = 0
    while start < len(values):
        stop = _cut(values, start)
        part, first = values[start:stop], firsts[start:stop]
        inside = part != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | first[1:]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | first[1:]
        up, down = _power_table(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        yield Runs(sums, down, np.flatnonzero(begins), np.flatnonzero(ends) + 1, start)
        start = stop


def run_hashes(values: np.ndarray, text_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of non-zero byte values that lies within one text."""
    hashes, starts_seen = [], []
    for runs in find_runs(values, text_bounds):
        hashes.append(runs.hashes(runs.begin, runs.end))
        starts_seen.append(runs.begin + runs.start)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(text_bounds), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_seen), text_bounds)


def word_and_stem_hashes(texts: pa.Array, stem: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text number, hash)`` of all words, and of the first ``stem`` bytes of longer words.

    The forms of a long inflected word share the second hash.  It never equals
    that of the same letters as a whole word.
    """
    data, text_bounds = text_bytes(texts)
    for runs in find_runs(_VALUES[data], text_bounds):
        owner = np.searchsorted(text_bounds, runs.begin + runs.start, side="right") - 1
        yield owner, runs.hashes(runs.begin, runs.end)
        longer = runs.end - runs.begin > stem
        begin = runs.begin[longer]
        yield owner[longer], mix(runs.hashes(begin, begin + stem) + np.uint64(1))


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, text bounds ignored."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(length):
        total = total * _GRAM_MULTIPLIER + words[step : step + count]
    return mix(total)


def gram_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions whose run of ``length`` words stays within its own text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    total = int(counts.sum())
    shift = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + shift


def byte_slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows with about equal bytes, one row at least."""
    _, bounds = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield texts.slice(start, stop - start)
        start = stop


def gram_hashes_at(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """``gram_hashes`` for the given starts only."""
    total = np.zeros(len(starts), dtype=np.uint64)
    for step in range(length):
        total = total * _GRAM_MULTIPLIER + words[starts + step]
    return mix(total)
