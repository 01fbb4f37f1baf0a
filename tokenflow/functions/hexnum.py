"""Hexadecimal text of any length to exact decimal text, as a Spark expression.

Token ids are 256-bit numbers written as zero-padded hex topics, beyond any
Spark numeric type.  Short values (up to 15 significant digits, below 2**60)
go through ``conv``.  Longer values are folded into base-10**9 limbs with
``aggregate``: the hex digits are taken seven at a time (28 bits), and each
chunk multiplies the limb array by 2**28 and adds itself, carrying upward.  A
limb stays below 10**9 and a product below 2**58, so ``bigint`` arithmetic is
exact and the limb array grows with the number; there is no length cap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenflow.functions.longnum import whole_quotient

_CHUNK_DIGITS = 7
_CHUNK_FACTOR = 1 << (4 * _CHUNK_DIGITS)
_LIMB_BASE = 1_000_000_000


def _limb_fold(digits: Column) -> Column:
    """Decimal text of a non-empty string of hex digits without leading zeros."""
    width = F.length(digits)
    pad = (F.lit(_CHUNK_DIGITS) - width % _CHUNK_DIGITS) % _CHUNK_DIGITS
    padded = F.concat(F.repeat(F.lit("0"), pad), digits)
    chunks = F.regexp_extract_all(padded, F.lit("[0-9a-fA-F]{7}"), 0)

    def add_chunk(limbs: Column, chunk: Column) -> Column:
        value = F.conv(chunk, 16, 10).cast("long")
        step = F.aggregate(
            limbs,
            F.struct(F.array().cast("array<long>").alias("out"), value.alias("carry")),
            lambda acc, limb: F.struct(
                F.array_append(
                    acc["out"], (limb * F.lit(_CHUNK_FACTOR) + acc["carry"]) % F.lit(_LIMB_BASE)
                ).alias("out"),
                whole_quotient(limb * F.lit(_CHUNK_FACTOR) + acc["carry"], _LIMB_BASE).alias("carry"),
            ),
        )
        return F.when(step["carry"] > 0, F.array_append(step["out"], step["carry"])).otherwise(
            step["out"]
        )

    limbs = F.aggregate(chunks, F.array().cast("array<long>"), add_chunk)
    text = F.array_join(
        F.transform(F.reverse(limbs), lambda limb: F.lpad(limb.cast("string"), 9, "0")), ""
    )
    return F.regexp_replace(text, "^0+(?=[0-9])", "")


def hex_to_decimal(text: Column) -> Column:
    """Exact decimal text of hex ``text`` with an optional lower-case ``0x``.

    Null unless the text is hex digits (any case) after the optional prefix.
    The result has no leading zeros; zero is ``"0"``.
    """
    valid = text.rlike("^(0x)?[0-9a-fA-F]+$")
    bare = F.regexp_replace(text, "^0x", "")
    significant = F.regexp_replace(bare, "^0+", "")
    return (
        F.when(~valid, F.lit(None).cast("string"))
        .when(significant == "", F.lit("0"))
        .when(F.length(significant) <= 15, F.conv(significant, 16, 10))
        .otherwise(_limb_fold(significant))
    )
