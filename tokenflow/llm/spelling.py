"""Grouping the spelling variants of words: for every word the commoner one that it may be a slip of.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  Near words are found without comparing all words.  Every letter is reduced to
one of eight symbols, which makes near words equal or near as well.  A reduced word has
few neighbours, since only eight symbols can take a letter's place: they are all written
out and joined with the reduced words that exist.  The original words of every match are
then compared, as different letters can share a symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenflow.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
WORD = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = "01234567"


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in every text, A to Z in lower case; null has none."""
    run = F.col("word")
    is_ascii = F.octet_length(run) == F.length(run)
    return documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).select(
        "doc_id", F.when(is_ascii, F.lower(run)).otherwise(F.translate(run, UPPER, LOWER)).alias("word")
    )


def reduced(word: Column) -> Column:
    """``word`` with every character replaced by one of eight symbols."""
    symbols = "".join(SYMBOLS[ord(letter) % len(SYMBOLS)] for letter in LETTERS)
    return F.regexp_replace(F.translate(word, LETTERS, symbols), f"[^{SYMBOLS}]", SYMBOLS[0])


def neighbours(form: Column) -> Column:
    """``form`` itself, all forms with one symbol less and all with one symbol replaced by a greater one.

    Every pair of near forms is found from one of them, so those with a symbol more or a
    lesser one are left to the other side.
    """
    places = F.sequence(F.lit(1), F.length(form))

    def before(place: Column) -> Column:
        return F.substring(form, F.lit(1), place - 1)

    def after(place: Column) -> Column:
        return F.substring(form, place + 1, F.length(form))

    def greater(place: Column) -> Column:
        symbols = F.split(F.substring(F.lit(SYMBOLS), F.substring(form, place, F.lit(1)).cast("int") + 2, F.lit(len(SYMBOLS))), "")
        return F.transform(F.filter(symbols, lambda s: s != ""), lambda s: F.concat(before(place), s, after(place)))

    shorter = F.array_distinct(F.transform(places, lambda place: F.concat(before(place), after(place))))
    return F.concat(F.array(form), shorter, F.flatten(F.transform(places, greater)))


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two words that are one character apart, in both directions."""
    # A word has dozens of neighbours, so even a small table of words is spread over all tasks.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forms = words.repartition(tasks, "word").withColumn("form", reduced(F.col("word")))
    left = forms.select("word", "n", F.col("form").alias("own"), F.explode(neighbours(F.col("form"))).alias("form"))
    right = forms.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "form")
    # Words of one form meet twice; one of the two is enough.
    once = (F.col("own") != F.col("form")) | (F.col("word") < F.col("near"))
    pairs = left.join(right, "form").where(once & (F.levenshtein("word", "near", 1) == 1))
    sides = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(sides))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where following the forms ends.

    A form is at least twice as frequent as its word, so there are no cycles and a
    path of frequencies up to 2**63 ends within six rounds of doubling.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(spark, roots.join(further, "root", "left"), "word-forms")
        if roots.where("further is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Every word with its near words and the commoner word that it is taken for.

    ``words`` has one row per occurrence in the column ``word``; null is no word.  Words
    shorter than ``least_length`` characters or rarer than ``least_count`` take no part.
    ``form`` is the most frequent near word, of equally frequent ones the first in
    code-point order, if it is at least twice as frequent as the word, else null; ``root``
    is where following the forms ends, the word itself if it has none.  ``n`` and
    ``form_n`` are frequencies, ``n_near`` is the number of near words.
    """
    spark = words.sparkSession
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    known = stored(spark, counts.where(F.col("n") >= least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_pairs(known).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= 2 * F.col("n")
    near = stored(
        spark,
        near.select(
            "word",
            "n_near",
            F.when(is_form, F.col("best.word")).alias("form"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(near.where("form is not null"))
    return (
        known.join(near, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
        )
    )
