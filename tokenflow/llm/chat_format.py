"""Chat transcripts as training windows with a loss mask.

A turn is written as::

    <turn ROLE>
    TEXT
    </turn>

Where a text itself holds the start of such a mark, backslashes before it are
doubled and one more is added, so only real marks have none; reading undoes it.

A conversation longer than the token budget becomes several windows.  Prefix sums
of the turns' tokens say which turns fit together; windows never cut a turn.
Every window starts with the system turn, then repeats as much of the latest
history as its share of the budget allows, then continues with new turns.  Only
new assistant turns are targets, so each is learned once.

Everything is DataFrame expressions.  A conversation is gathered into one row,
since its transcript is one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 4096
HISTORY = 1024

END = "\n</turn>\n"


def escape(text: Column) -> Column:
    """Mark the control strings inside a text as text, by a backslash after their first sign."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _escape_role(role: Column) -> Column:
    for plain, code in (("&", "&amp;"), (">", "&gt;"), ("\n", "&nl;")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, code in (("\n", "&nl;"), (">", "&gt;"), ("&", "&amp;")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def format_chats(
    turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None
) -> DataFrame:
    """Write every conversation as windows of at most ``budget`` tokens.

    ``tokens`` is the number of tokens of a row's text.  Without it a turn counts with
    its bytes: no byte-level tokenizer makes more tokens, so the budget always holds,
    but windows are shorter than they could be.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are taken in the order of
    ``turn`` (null first), then role and text; repeated rows are repeated turns; a
    null role or text is an empty one.  A turn that alone exceeds the budget has a
    window to itself and stays whole.

    Returns one row per window: ``conv_id``; ``window`` from 0; ``text``;
    ``n_repeated``, how many of its first turns earlier windows already had; and
    ``targets``, an array of ``start, length`` in code points of ``text`` that the
    loss covers.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("<turn "), _escape_role(role), F.lit(">\n"))
    own = F.octet_length(escape(text)) if tokens is None else F.coalesce(tokens, F.lit(0))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    sums = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    written = turns.select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.concat(head, escape(text), F.lit(END)).alias("line"),
        F.length(head).alias("head"),
        (F.octet_length(F.concat(head, F.lit(END))) + own).alias("tokens"),
    ).select("*", F.length("line").cast("long").alias("chars"))
    numbered = written.select(
        "conv_id",
        F.struct(
            F.row_number().over(order).alias("at"),
            "line",
            (F.coalesce("role", F.lit("")) == "assistant").alias("target"),
            (F.coalesce("role", F.lit("")) == "system").alias("system"),
            "head",
            "chars",
            F.sum("tokens").over(sums).alias("tokens_to"),
            F.sum("chars").over(sums).alias("chars_to"),
        ).alias("t"),
    )
    chats = numbered.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    # The system turn is the first one, if it has that role.
    first = F.col("t")[0]
    chats = chats.withColumn("kept", F.when(first["system"], 1).otherwise(0)).withColumn(
        "kept_tokens", F.when(first["system"], first["tokens_to"]).otherwise(F.lit(0).cast("long"))
    )

    def tokens_before(at: Column) -> Column:
        """Tokens of the turns before turn number ``at`` (from 1)."""
        return F.when(at > 1, F.get("t", at - 2)["tokens_to"]).otherwise(F.lit(0).cast("long"))

    def next_start(starts: Column, turn: Column) -> Column:
        """Open a window at ``turn`` if the one that began last has no room for it."""
        begin = F.element_at(starts, -1)
        spent = F.when(begin > 1, F.col("kept_tokens") + F.lit(history)).otherwise(F.lit(0).cast("long"))
        full = turn["tokens_to"] - tokens_before(begin) + spent > budget
        return F.when(full & (turn["at"] > begin), F.array_append(starts, turn["at"])).otherwise(starts)

    starts = F.aggregate("t", F.array(F.lit(1)), next_start)
    windows = (
        chats.withColumn("starts", starts)
        .select("*", F.posexplode("starts").alias("window", "start"))
        .withColumn("stop", F.coalesce(F.get("starts", F.col("window") + 1), F.size("t") + 1))
    )
    # History: the turns before the window whose tokens fit the share, latest first.
    near = F.filter(
        F.slice("t", F.col("kept") + 1, F.greatest(F.col("start") - F.col("kept") - 1, F.lit(0))),
        lambda turn: tokens_before(F.col("start")) - tokens_before(turn["at"]) <= history,
    )
    system = F.when(F.col("start") > 1, F.slice("t", 1, F.col("kept"))).otherwise(F.slice("t", 1, 0))
    windows = (
        windows.withColumn("repeated", F.concat(system, near))
        .withColumn("new", F.slice("t", F.col("start"), F.col("stop") - F.col("start")))
        .withColumn(
            "before", F.aggregate("repeated", F.lit(0).cast("long"), lambda total, turn: total + turn["chars"])
        )
    )
    origin = F.col("new")[0]["chars_to"] - F.col("new")[0]["chars"]
    targets = F.transform(
        F.filter("new", lambda turn: turn["target"]),
        lambda turn: F.struct(
            (F.col("before") + turn["chars_to"] - turn["chars"] - origin + turn["head"]).alias("start"),
            (turn["chars"] - turn["head"] - len(END)).alias("length"),
        ),
    )
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform(F.concat("repeated", "new"), lambda turn: turn["line"]), "").alias("text"),
        F.size("repeated").alias("n_repeated"),
        targets.alias("targets"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a window as an array of ``role, text``, read back from its text."""
    lines = F.filter(F.split(text, r"(?<=\n</turn>\n)"), lambda line: line != "")
    return F.transform(
        lines,
        lambda line: F.struct(
            _unescape_role(F.regexp_extract(line, r"^<turn ([^>]*)>\n", 1)).alias("role"),
            unescape(
                F.substr(
                    line,
                    F.locate(">\n", line) + 2,
                    F.length(line) - F.locate(">\n", line) - F.lit(1 + len(END)),
                )
            ).alias("text"),
        ),
    )


def chat_digests(windows: DataFrame) -> DataFrame:
    """What can be read back from the windows of each conversation.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: all turns once, the text that the loss covers, and the size
    of the windows.
    """
    turns = read_turns(F.col("text"))
    learned = F.transform(
        "targets",
        lambda span: unescape(F.substr("text", (span["start"] + 1).cast("int"), span["length"].cast("int"))),
    )
    parts = windows.select(
        "conv_id",
        F.struct(
            "window",
            F.slice(turns, F.col("n_repeated") + 1, F.greatest(F.size(turns) - F.col("n_repeated"), F.lit(0))).alias(
                "turns"
            ),
            F.array_join(learned, "").alias("learned"),
            F.length("text").cast("long").alias("chars"),
        ).alias("w"),
    )
    chats = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("w")).alias("w"), F.sum("w.chars").alias("formatted_chars")
    )
    turns = F.flatten(F.transform("w", lambda w: w["turns"]))
    transcript = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("w", lambda w: w["learned"]), "")
    return chats.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(transcript.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
