"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken

from tokenflow.llm.merge_automaton import MergeAutomaton, split_words

END_OF_TEXT = "<|endoftext|>"
LONG_SPACE = re.compile(r"\s{100000}")
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenIds:
    """Encodes whole texts to 32-bit ids.

    ``ranks`` is the content of a rank file: a base64 token and its id per
    line.  The end-of-text mark inside a text becomes the id after the last.
    """

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding(
            "byte_bpe",
            pat_str=WORD_PATTERN,
            mergeable_ranks=table,
            special_tokens={END_OF_TEXT: max(table.values()) + 1},
        )
        self.table = table

    @cached_property
    def automaton(self) -> MergeAutomaton:
        return MergeAutomaton(self.table)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without added special tokens.

        The fast encoder refuses texts with about a million white-space characters in a
        row; those take the automaton, which has no such limit.
        """
        if LONG_SPACE.search(text):
            return self._encode_any(text)
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def _encode_any(self, text: str) -> np.ndarray:
        ids = []
        for number, part in enumerate(text.split(END_OF_TEXT)):
            if number:
                ids.append(self.encoding.eot_token)
            for word in split_words(part):
                ids += self.automaton.encode(word.encode())
        return np.array(ids, dtype="<u4")


@lru_cache(maxsize=2)
def load_vocabulary(ranks: bytes) -> TokenIds:
    """One encoder per worker process serves all its batches."""
    return TokenIds(ranks)
