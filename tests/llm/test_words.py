from __future__ import annotations

import numpy as np
import pyarrow as pa

from tests.llm.rows import ODD_TEXTS, prose, words_of
from tokenflow.llm import words


def test_word_hashes_follow_the_words(monkeypatch):
    texts = [*ODD_TEXTS, prose(1, 3000), "long" * 900, *[prose(n, n) for n in range(30)]]
    expected = [words_of(t) for t in texts]
    for piece in (64, 1 << 20):
        monkeypatch.setattr(words, "PIECE_BYTES", piece)
        hashes, bounds = words.word_hashes(pa.array(texts))
        assert np.diff(bounds).tolist() == [len(w) for w in expected]
        pairs = set(zip((w for ws in expected for w in ws), hashes.tolist()))
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_forms_of_a_long_word_share_their_beginning(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 16)
    texts = pa.array(["Walking walked", None, "walk WALKER x", "walkwalk"])
    found = {}
    for owner, hashes in words.word_and_stem_hashes(texts, 4):
        for text, value in zip(owner.tolist(), hashes.tolist()):
            found.setdefault(text, set()).add(value)
    assert {text: len(values) for text, values in found.items()} == {0: 3, 2: 4, 3: 2}
    assert len(found[0] & found[2]) == len(found[0] & found[3]) == len(found[2] & found[3]) == 1


def test_sliced_column_and_gram_positions():
    texts = pa.array(["a b c", "d e", None, "f g h i"])
    whole, bounds = words.word_hashes(texts)
    part, _ = words.word_hashes(texts.slice(1, 3))
    assert part.tolist() == whole[3:].tolist()
    assert words.gram_starts(bounds, 3).tolist() == [0, 5, 6]
    assert (words.gram_hashes(whole, 3)[[0, 5]] == words.gram_hashes_at(whole, np.array([0, 5]), 3)).all()


def test_byte_slices_keep_every_row():
    texts = pa.array([None, "a" * 50, "", "b" * 5, "c" * 5])
    assert [len(s) for s in words.byte_slices(texts, 12)] == [1, 1, 3]
