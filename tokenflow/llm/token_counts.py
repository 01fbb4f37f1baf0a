"""Token counts of whole texts under a SentencePiece model.

Only lengths leave the Python tasks.  Texts are encoded in batches of about
equal bytes, and a long text is cut where no token can reach across: at a
single space between two ASCII letters or digits.  The encoder puts the same
mark before a text as it makes of such a space, so the parts' counts add up to
the whole text's count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tokenflow.llm.words import byte_slices

PART_CHARS = 1 << 16
SPACE_MARK = "▁"
_SAFE_SPACE = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")


@lru_cache(maxsize=2)
def load_model(model: bytes) -> tuple[SentencePieceProcessor, bool]:
    """The processor, and whether texts can be cut at spaces under its vocabulary."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i).lstrip(SPACE_MARK) for i in range(processor.get_piece_size()))
    apart = not any(SPACE_MARK in p for p in pieces)
    return processor, apart and processor.encode("a b") == processor.encode("a") + processor.encode("b")


def safe_parts(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """Cut a text at safe spaces into parts of ``part_chars`` or a little more; the spaces go."""
    parts, start = [], 0
    while len(text) - start > part_chars:
        space = _SAFE_SPACE.search(text, start + part_chars)
        if not space:
            break
        parts.append(text[start : space.start()])
        start = space.end()
    return [*parts, text[start:]]


def count_tokens(texts: pa.Array, model: bytes, part_chars: int = PART_CHARS) -> np.ndarray:
    """Tokens per text; null counts as empty."""
    processor, can_cut = load_model(model)
    counts = []
    for some in byte_slices(texts, 1 << 20):
        parts, owners = [], []
        for i, text in enumerate(some.fill_null("").to_pylist()):
            cut = safe_parts(text, part_chars) if can_cut else [text]
            parts += cut
            owners += [i] * len(cut)
        lengths = [len(ids) for ids in processor.encode(parts, num_threads=1)]
        counts.append(np.bincount(owners, lengths, len(some)).astype(np.int64))
    return np.concatenate(counts) if counts else np.zeros(0, np.int64)


def token_counter(spark: SparkSession, model_path: str | None = None) -> Callable[[Column], Column]:
    """A column function: text to its number of tokens, without begin or end tokens.

    ``model_path`` is read once here and sent to the tasks; by default it is
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts, model.value))

    return count
