"""A Merkle manifest of a document table: one root that commits to every row.

Every document is a leaf.  The leaves of a language, in the order of their ids,
are hashed in pairs until one digest is left, and so are the languages' digests.
A document's proof is the list of digests it is hashed with on the way to the
root; whoever holds the root can check one document without the others.

No step sorts the documents.  A leaf's place is the number of smaller ids of its
language.  The ids are kept as bitmaps, one row per 64 ids that holds at least
one, and a directory of counts says how many ids stand before each row.  From the
places, leaves go to blocks of 128, each block is hashed on its own, and the
digests of the blocks are the leaves of the next tier.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenflow.session import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 7
WORD_BITS = 6
# A directory node has at most 2**20 children; three levels cover all 64-bit ids.
FAN_BITS = (19, 19)


def fields_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of several values: byte count and text of each, a dash for null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _shift(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", value, bits if isinstance(bits, Column) else F.lit(bits))


def _with_counts_before(nodes: DataFrame, fans: Sequence[int] = FAN_BITS) -> DataFrame:
    """``nodes`` with ``before``: how many ids of the tree stand in smaller nodes; they hold ``n`` each.

    Nodes are counted within their parent and parents within theirs, so no task
    orders more than one parent's children.
    """
    if not fans:
        order = Window.partitionBy("tree").orderBy("node")
        return nodes.withColumn("before", F.sum("n").over(order) - F.col("n"))
    nodes = nodes.withColumn("parent", _shift(F.col("node"), fans[0]))
    parents = nodes.groupBy("tree", F.col("parent").alias("node")).agg(F.sum("n").alias("n"))
    above = _with_counts_before(parents, fans[1:]).select("tree", F.col("node").alias("parent"), "before")
    within = F.sum("n").over(Window.partitionBy("tree", "parent").orderBy("node")) - F.col("n")
    nodes = nodes.withColumn("within", within).join(above, ["tree", "parent"])
    return nodes.withColumn("before", F.col("before") + F.col("within")).drop("parent", "within")


def id_bitmaps(ids: DataFrame) -> DataFrame:
    """``tree, node, bits, n, before`` from ``tree, id``: rows of 64 bits, their number of ids and that of all before."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    bitmaps = ids.groupBy("tree", _shift(F.col("id"), WORD_BITS).alias("node")).agg(F.bit_or(bit).alias("bits"))
    return _with_counts_before(bitmaps.withColumn("n", F.bit_count("bits").cast("long")))


def with_places(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``rows`` with ``place``, the number of smaller ids in the row's tree."""
    from_own = F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    smaller = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(from_own)))
    rows = rows.withColumn("node", _shift(F.col("id"), WORD_BITS)).join(bitmaps, ["tree", "node"])
    return rows.withColumn("place", F.col("before") + smaller).drop("node", "bits", "n", "before")


def _pairs(nodes: Column) -> Column:
    """The level above: digests of every two nodes, of a last single one alone."""
    firsts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(
        firsts, lambda i: F.sha2(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256)
    )


def _height(n: Column) -> Column:
    """How many levels lie between ``n`` nodes and their top."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def _levels(leaves: Column, height: Column) -> Column:
    """The nodes of a block level by level, ``height`` levels above its leaves."""
    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(leaves), lambda done, _: F.concat(done, F.array(_pairs(F.element_at(done, -1)))))


def _siblings(levels: Column, slot: Column) -> Column:
    """What a block's leaf is hashed with, level by level: the text ``before`` and ``after`` it."""

    def at(nodes: Column, level: Column) -> Column:
        place = _shift(slot, level)
        is_right = place % 2 == 1
        return F.struct(
            F.when(is_right, F.get(nodes, place - 1)).otherwise("").alias("before"),
            F.when(is_right, "").otherwise(F.coalesce(F.get(nodes, place + 1), F.lit(""))).alias("after"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), at)


def _slot(place: str) -> Column:
    return F.col(place).bitwiseAND((1 << BLOCK_LEVELS) - 1).cast("int")


def hash_blocks(leaves: DataFrame, sizes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All tiers of blocks over ``tree, place, node``, and the top digest of every tree.

    ``sizes`` has the number ``n`` of leaves per tree.  A tier holds one row per block:
    ``tree, block, levels``.
    """
    spark = leaves.sparkSession
    heights = sizes.select("tree", _height(F.col("n")).alias("height"))
    most = heights.agg(F.max("height")).first()[0] or 0
    tiers = []
    for done in range(0, max(most, 1), BLOCK_LEVELS):
        slots = F.sort_array(F.collect_list(F.struct("place", "node")))["node"]
        here = F.greatest(F.lit(0), F.least(F.lit(BLOCK_LEVELS), F.col("height") - done))
        blocks = (
            leaves.groupBy("tree", _shift(F.col("place"), BLOCK_LEVELS).alias("block"))
            .agg(slots.alias("slots"))
            .join(heights, "tree")
            .select("tree", "block", _levels(F.col("slots"), here).alias("levels"))
        )
        tiers.append(stored(spark, blocks, "manifest-blocks"))
        top = F.element_at("levels", -1)[0]
        leaves = tiers[-1].select("tree", F.col("block").alias("place"), top.alias("node"))
    return tiers, leaves.select("tree", F.col("node").alias("top"))


def with_proofs(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks with ``above``, the siblings from their top digest on, and the columns of ``tops``.

    ``tops`` has one row per tree, with ``above`` from the tree's top on.
    """
    blocks = tiers[-1].join(tops, "tree")
    rest = [c for c in tops.columns if c not in ("tree", "above")]
    for tier in reversed(tiers[:-1]):
        upper = blocks.select(
            "tree", F.col("block").alias("parent"), F.col("levels").alias("upper_levels"), "above", *rest
        )
        path = F.concat(_siblings(F.col("upper_levels"), _slot("block")), F.col("above"))
        blocks = (
            tier.withColumn("parent", _shift(F.col("block"), BLOCK_LEVELS))
            .join(upper, ["tree", "parent"])
            .select("tree", "block", "levels", path.alias("above"), *rest)
        )
    return blocks


def join_trees(subroots: DataFrame) -> DataFrame:
    """``tree, subroot, root, above`` from ``tree, top``: the trees' digests hashed together in order of their names.

    There is one tree per language, so one row holds the digests of them all.
    """
    trees = subroots.agg(F.sort_array(F.collect_list(F.struct("tree", "top"))).alias("trees"))
    levels = _levels(F.col("trees")["top"], _height(F.size("trees")))
    return (
        trees.where(F.size("trees") > 0)
        .select(levels.alias("levels"), F.posexplode("trees").alias("place", "own"))
        .select(
            F.col("own")["tree"].alias("tree"),
            F.col("own")["top"].alias("subroot"),
            F.element_at("levels", -1)[0].alias("root"),
            _siblings(F.col("levels"), F.col("place")).alias("above"),
        )
    )


def prove(rows: DataFrame) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``; they have ``tree, id, leaf`` and any other columns.

    ``proof`` lists what stands before and after the leaf's digest at every level, one
    of both, or neither where the digest is hashed alone.  Of different leaves under
    one id the least is in the tree.  Trees are ordered by their name's bytes.
    """
    spark = rows.sparkSession
    bitmaps = stored(spark, id_bitmaps(rows.select("tree", "id")), "id-ranks")
    placed = stored(spark, with_places(rows, bitmaps), "manifest-leaves")
    leaves = placed.groupBy("tree", "place").agg(F.min("leaf").alias("node"))
    tiers, subroots = hash_blocks(leaves, bitmaps.groupBy("tree").agg(F.sum("n").alias("n")))
    blocks = with_proofs(tiers, join_trees(subroots))
    proof = F.concat(_siblings(F.col("levels"), _slot("place")), F.col("above"))
    return (
        placed.withColumn("block", _shift(F.col("place"), BLOCK_LEVELS))
        .join(blocks, ["tree", "block"])
        .select(*rows.columns, "subroot", "root", proof.alias("proof"))
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def verify_documents(documents: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """Every document's leaf, proof and whether the document as received leads to the root.

    ``received`` names, for fields that may have changed since the manifest was made,
    the column with the value that arrived.  Without it every document is checked as
    it stands.

    A null field differs from an empty one.  Repeated rows share one leaf.  Of different
    rows under one id and language, the manifest holds the one with the least leaf; the
    others are not verified.  A row without an id has no place in the manifest: it has a
    leaf, null digests, and is not verified.  A null language is one of its own, the first.
    """
    received = received or {}
    language = F.col("lang").cast("string")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce(F.concat(F.lit("+"), language), F.lit("")).alias("tree"),
        fields_digest([F.col(f) for f in FIELDS]).alias("leaf"),
        fields_digest([F.col(received.get(f, f)) for f in FIELDS]).alias("received"),
    )
    proven = prove(rows.where("id is not null"))
    sides = F.transform("proof", lambda side: F.concat(side["before"], side["after"]))
    checked = proven.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(sides, ""), 256).alias("proof_sha256"),
        fold(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
    nothing = [F.lit(None).cast("string").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")]
    without_id = rows.where("id is null").select(F.col("id").alias("doc_id"), "leaf", *nothing, F.lit(False).alias("verified"))
    return checked.unionByName(without_id)
