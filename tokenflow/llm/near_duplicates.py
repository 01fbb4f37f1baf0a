"""Similarity join of documents on their word five-grams, by MinHash banding.

1.  Each document becomes the set of its five-word runs.  Documents with equal
    sets are one *text* from here on, counted once with its number of copies, so
    a page copied a million times costs as much as one.
2.  A text's MinHash signature is cut into bands.  Texts that agree in a band are
    candidates.  Bands and rows are chosen so that a pair at the threshold agrees
    somewhere with the wanted probability.
3.  Candidates that hang together form a family.  Within a family every pair is
    compared on the full sets, in the task: pairs never become rows.  A large
    family is cut into blocks, and each pair of blocks is a task of its own.
4.  Linked texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.components import components
from tokenflow.llm.keys import document_key
from tokenflow.llm.words import byte_slices, gram_hashes, mix, word_hashes
from tokenflow.session import shared_work_dir

GRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 256
BLOCK_GRAMS = 1 << 20
BLOCK_TEXTS = 1 << 10

KEY = "struct<no_id: boolean, id: long, text_hash: long>"
SIGNATURES = f"doc_id long, key {KEY}, set_a long, set_b long, n_grams long, bands array<long>"


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the most selective split that finds a pair at the threshold with ``recall``."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows))))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def gram_sets(texts: pa.Array, length: int = GRAM_WORDS) -> Iterator[np.ndarray]:
    """The distinct five-gram hashes of each text; a shorter text is one gram, an empty one none."""
    words, bounds = word_hashes(texts)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        yield np.unique(gram_hashes(words[start:stop], min(length, stop - start))) if stop > start else words[:0]


def min_hashes(grams: np.ndarray, count: int) -> np.ndarray:
    """The least value of ``count`` hash functions over a set."""
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64))
    factor, shift = (seeds[:count] | np.uint64(1)).astype(np.uint32), seeds[count:].astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(grams), 1024):
        values = grams[start : start + 1024].astype(np.uint32)[:, None] * factor + shift
        np.minimum(least, values.min(axis=0), out=least)
    return least


def signatures(documents: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document a 128-bit key of its gram set, the set's size and its band hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in byte_slices(batch.column(1)):
                keys, counts, hashes = [], [], []
                for grams in gram_sets(texts):
                    keys.append((grams.sum(dtype=np.uint64), mix(grams ^ np.uint64(len(grams))).sum(dtype=np.uint64)))
                    counts.append(len(grams))
                    band = np.arange(bands, dtype=np.uint64)
                    for row in min_hashes(grams, bands * rows).reshape(bands, rows).T:
                        band = mix(band * np.uint64(0x9E3779B97F4A7C15) + row)
                    hashes.append(band)
                set_a, set_b = np.array(keys, dtype=np.uint64).view(np.int64).T
                ends = pa.array(np.arange(len(texts) + 1) * bands, pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(hashes).view(np.int64)))
                ids, own_keys = (batch.column(i).slice(done, len(texts)) for i in (0, 2))
                yield pa.RecordBatch.from_arrays(
                    [ids, own_keys, pa.array(set_a), pa.array(set_b), pa.array(counts, pa.int64()), lists],
                    ["doc_id", "key", "set_a", "set_b", "n_grams", "bands"],
                )
                done += len(texts)

    columns = [F.col("doc_id").cast("long"), "text", document_key().alias("key")]
    return documents.select(*columns).mapInArrow(sign, SIGNATURES)


def with_heads(links: DataFrame, name: str) -> DataFrame:
    """``text`` and the least text of its component, for all texts in ``components``."""
    return links.select(F.col("a").alias("text"), F.col("b").alias(name)).unionByName(
        links.select(F.col("b").alias("text"), F.col("b").alias(name)).distinct()
    )


def candidate_families(texts: DataFrame) -> DataFrame:
    """``text, family`` of all texts that share a band with another, by chains of shared bands."""
    bands = texts.select("text", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("text").alias("head"), F.count("*").alias("n")).where("n > 1")
    return with_heads(components(bands.join(heads, "band").select("text", "head")), "family")


def count_links(
    sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text and the first text of its component.

    Given the side of each text, only pairs across the sides are compared.  Shared grams are
    counted by matrix products over the grams that at least two texts have.
    """
    sizes = np.array([len(s) for s in sets])
    _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(seen > 1) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[seen[gram] > 1]
    gram = place[gram[seen[gram] > 1]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        low, high = np.searchsorted(gram, [start, start + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[low:high], gram[low:high] - start] = 1
        shared += has @ has.T
    linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if side is not None:
        linked &= side[:, None] != side[None, :]
    root = np.arange(len(sets))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1, initial=len(sets)))
        lower = lower[lower]
        if (lower == root).all():
            return linked @ copies, root
        root = lower


def verified_links(documents: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """``text, root, links``: verified links per text and block pair.

    ``members`` has ``text, key, family, copies, blocks``, the key being that of a
    document with the text; a family in several blocks
    is compared block against block, each text going to all pairs of its block.
    """
    texts = documents.select(document_key().alias("key"), F.col("text").alias("body"))
    schema = "family long, blocks long, text long, copies long, grams binary"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for bodies in byte_slices(batch.column(4)):
                grams = pa.array([g.tobytes() for g in gram_sets(bodies)], pa.binary())
                kept = [batch.column(i).slice(done, len(bodies)) for i in range(4)]
                yield pa.RecordBatch.from_arrays([*kept, grams], ["family", "blocks", "text", "copies", "grams"])
                done += len(bodies)

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("text")
        sets = [np.frombuffer(g, dtype=np.uint64) for g in group["grams"].to_pylist()]
        text = group["text"].to_numpy()
        # Pairs within a block are compared once, in the task of that block alone.
        within = group["low"][0] == group["high"][0]
        side = None if within else group["own"].to_numpy()
        links, root = count_links(sets, group["copies"].to_numpy(), side, threshold)
        return pa.table({"text": text, "root": text[root], "links": links.astype(np.int64)})

    own = F.col("own")
    return (
        members.join(texts, "key")
        .dropDuplicates(["text"])
        .select("family", "blocks", "text", "copies", "body")
        .mapInArrow(gather, schema)
        .withColumn("own", F.pmod(F.xxhash64("text"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")})
        .groupBy("family", "low", "high")
        .applyInArrow(compare, "text long, root long, links long")
    )


def document_classes(documents: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``doc_id, key, first, n_links`` per row: its own key, the least key of its class, and its links."""
    shared_work_dir(documents.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    signed = signatures(documents, bands, rows).checkpoint()
    grams = ["set_a", "set_b"]
    # The checkpoint fixes the numbers of the texts.
    texts = (
        signed.where("n_grams > 0")
        .groupBy(*grams)
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("n_grams").alias("n_grams"),
            F.first("bands").alias("bands"),
        )
        .withColumn("text", F.monotonically_increasing_id())
        .checkpoint()
    )
    families = candidate_families(texts).join(texts.select("text", "key", "copies", "n_grams"), "text")
    sizes = families.groupBy("family").agg(
        F.greatest(
            F.ceil(F.sum("n_grams") / BLOCK_GRAMS), F.ceil(F.count("*") / BLOCK_TEXTS), F.lit(1)
        ).alias("blocks")
    )
    members = families.join(sizes, "family").select("text", "key", "family", "copies", "blocks")
    found = verified_links(documents, members, threshold).checkpoint()
    classes = with_heads(components(found.select("text", "root")), "class")
    firsts = classes.join(texts.select("text", "key"), "text").groupBy("class").agg(F.min("key").alias("first"))
    links = found.groupBy("text").agg(F.sum("links").alias("links"))
    per_text = (
        texts.select(*grams, "text", "key", "copies")
        .join(links, "text", "left")
        .join(classes.join(firsts, "class").select("text", "first"), "text", "left")
        .select(
            *grams,
            F.coalesce("first", "key").alias("first"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    has_words = signed.where("n_grams > 0").select("doc_id", "key", *grams).join(per_text, grams)
    return has_words.select("doc_id", "key", "first", "n_links").unionByName(
        signed.where("n_grams = 0").select(
            "doc_id", "key", F.col("key").alias("first"), F.lit(0).cast("long").alias("n_links")
        )
    )


def near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """Class and number of near-duplicates of every document.

    Returns one row per row of ``documents``: ``doc_id``; ``class_id``, the least
    ``doc_id`` among all documents that chains of links connect it with, null if
    none has one; and ``n_links``, how many other documents have a Jaccard
    similarity of ``threshold`` or more with it.  Null and empty texts resemble
    nothing.  Documents without an id or with a shared one are compared like others.
    """
    return document_classes(documents, threshold, recall).select(
        "doc_id", F.when(~F.col("first.no_id"), F.col("first.id")).alias("class_id"), "n_links"
    )


def one_of_each_class(
    documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """The document with the least id of every class of near-duplicates.

    Different texts stay, also without an id or under one id.  Of rows with the same
    id and text one stays.
    """
    firsts = document_classes(documents, threshold, recall).where("key = first").select(F.col("key").alias("_key"))
    keyed = documents.withColumn("_key", document_key())
    return keyed.join(firsts.distinct(), "_key", "left_semi").dropDuplicates(["_key"]).select(documents.columns)
