from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents, prose
from tokenflow.llm import packing, token_counts
from tokenflow.llm.token_ids import load_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with white space, special strings and marks that tokenizers treat in a special way.
TRICKY = [*ODD_TEXTS, " a  b   c\n d\n\n e  ", "x <|endoftext|> y<s> </s>", "a ▁b ▁ c", "\u3000 x", "it's 12 3²½", "é ́a"]


def test_counts_equal_the_library():
    model = open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb").read()
    library = SentencePieceProcessor(model_proto=model)
    texts = [*TRICKY, prose(1, 5000), "z" * 3000, *[prose(n, n) for n in range(40)]]
    expected = [len(library.encode(t or "")) for t in texts]
    for part_chars in (1, 50, 1 << 16):
        assert token_counts.count_tokens(pa.array(texts), model, part_chars).tolist() == expected


def test_packed_pieces_are_the_library_ids(spark):
    texts = [*TRICKY, prose(1, 4000), *[prose(n, 3 * n) for n in range(60)], *["same text"] * 30]
    ranks = open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb").read()
    packed = packing.pack_documents(documents(spark, texts), ranks, capacity=256)
    rows = packed.withColumn("ids_crc32", F.crc32("ids")).collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for number, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(pieces[number], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert all(r["length"] == 256 for r in own[1:]) and sum(r["length"] for r in own) == len(ids)
        assert b"".join(r["ids"] for r in own) == ids.tobytes()
        assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= -(-total // 256) * 1.03 + 1


def test_plan_is_close_to_the_least_number_of_sequences():
    random = np.random.default_rng(1)
    for lengths in (random.integers(1, 2049, 5000), random.geometric(1 / 600, 20_000) % 2048 + 1, np.full(999, 700)):
        plan = packing.plan_packing(Counter(lengths.tolist()), 2048)
        least = max(-(-lengths.sum() // 2048), (lengths > 1024).sum(), 500 if (lengths == 700).all() else 0)
        assert plan.sequences <= 1.02 * least + 2


def test_no_documents(spark):
    assert packing.pack_documents(documents(spark, []), b"YQ== 0\n").count() == 0


def test_ids_of_very_long_white_space():
    """The fast encoder refuses such texts; they take another way to the same ids."""
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        own = load_vocabulary(file.read())
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in (" " * 1_000_000 + "x<|endoftext|> it's é", "a" + "\n " * 500_000):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
