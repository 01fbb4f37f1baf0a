"""Per-wallet NFT holding statistics, computed for all wallets at once.

For every wallet (any non-zero sender or recipient in the ledger) its token
histories are the ledger rows it sent or received, grouped by contract and
token id (null is a group value).  Histories of fungible (ERC20) contracts are
not holdings; histories made only of self-transfers are dropped.  Each kept
history is ordered by time (nulls first, then transaction offset, log offset
and hash), each row signed +1 into or -1 out of the wallet, and the rows are
paired by position into holding periods.  Periods then roll up to nine
statistics per wallet.

Plan shape (see ``wallet_summary``):

1. ledger rows -> one row per (wallet, transfer), the zero address excluded
   from the wallet column but kept as sender, so mints stay visible;
2. rows of fungible contracts leave here: they only make their wallets
   appear.  Rows without token id or contract fail their wallet and need only
   a grouped aggregate, never the window;
3. a window over (wallet, contract, token) gives position, the history's first
   row and the next row, so periods are read off the odd rows without another
   sort; the few long histories are ordered hour by hour instead, so neither a
   hot wallet nor a hot token sits in one task;
4. periods collapse per (wallet, contract) with map-side partial aggregation,
   then per wallet, so the ordered contract list only ever holds one entry per
   contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenflow.functions.columns import whole_days_between
from tokenflow.functions.constants import FUNGIBLE_STANDARD, ZERO_ADDRESS
from tokenflow.operators.merge import latest_per_key
from tokenflow.session import shared_work_dir

HISTORY_KEY = ["address", "contract_address", "token_id"]

# Ledger fields the holdings need.
HOLDING_FIELDS = [
    "transaction_time",
    "from_address",
    "to_address",
    "contract_address",
    "contract_name",
    "token_id",
]

REASON_MISSING_TOKEN = "missing token id"
REASON_MISSING_CONTRACT = "missing contract address"


def history_order() -> list[Column]:
    """Total order of the rows inside one token history."""
    return [
        F.col("transaction_time").asc_nulls_first(),
        F.col("transaction_offset").asc_nulls_first(),
        F.col("log_offset").asc_nulls_first(),
        F.col("transaction_hash").asc_nulls_first(),
    ]


def contract_standards(contracts: DataFrame) -> DataFrame:
    """One standard per exact contract address: latest ``sourced`` wins,
    ties by the greatest standard."""
    return latest_per_key(
        contracts.select("address", "sourced", "token_standard"),
        ["address"],
        ["sourced", "token_standard"],
        ["token_standard"],
    )


def enrich_standard(ledger: DataFrame, standards: DataFrame) -> DataFrame:
    """Attach each ledger row's contract token standard; never adds rows.

    ``standards`` has one row per address, so the left join keeps row counts.
    It is small next to the ledger; Spark broadcasts it when its estimated
    size is under the broadcast threshold and otherwise shuffles both sides,
    with adaptive execution splitting a hot collection's partition.
    """
    s = standards.select(
        F.col("address").alias("_std_address"), F.col("token_standard").alias("token_standard")
    )
    return ledger.join(s, ledger["contract_address"] == s["_std_address"], "left").drop(
        "_std_address"
    )


def is_fungible(standard: Column) -> Column:
    return standard.eqNullSafe(F.lit(FUNGIBLE_STANDARD))


def wallet_rows(ledger: DataFrame) -> DataFrame:
    """One row per (wallet, ledger row) the wallet sent or received.

    The zero address is never a wallet.  A transfer whose sender equals its
    recipient exactly is listed once for that wallet; addresses that differ only
    in case are different wallets.  Built from plain expressions and an
    explode, so it stays inside generated code.
    """
    sender, recipient = F.col("from_address"), F.col("to_address")
    zero = F.lit(ZERO_ADDRESS)
    as_sender = F.when(sender != zero, sender)
    as_recipient = F.when((recipient != zero) & ~recipient.eqNullSafe(sender), recipient)
    return ledger.select(F.explode(F.array(as_sender, as_recipient)).alias("address"), *ledger.columns).where(
        F.col("address").isNotNull()
    )


def history_rows(rows: DataFrame, spread: str | None = None, piece_seconds: int | None = None) -> DataFrame:
    """Order every history (wallet, contract, token) and read off its rows.

    Adds ``seq`` (1-based position), ``sign``, the history's first sender, time
    and contract name, ``kept`` (the history is not made only of
    self-transfers, compared ignoring case) and the next row's sign, time and
    hash (null after the last row), which pair the rows into periods without
    another sort.

    With ``piece_seconds`` a history is never ordered in one task as a whole
    (see ``_history_rows_in_pieces``), so a token traded back and forth
    millions of times is spread over tasks; ``rows`` is then read twice.
    Without, this is one window operator over one partitioning.

    ``spread`` names an extra key column: 0 for rows whose history matters and
    a hash bucket for rows that only pass through, so a large pass-through
    group is split across tasks.
    """
    keys = HISTORY_KEY + ([spread] if spread else [])
    rows = with_direction(rows)
    if piece_seconds:
        return _history_rows_in_pieces(rows, keys, piece_seconds)
    ordered = Window.partitionBy(*keys).orderBy(*history_order())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        rows.withColumn("seq", F.row_number().over(ordered))
        .withColumns({name: F.first(c).over(whole) for c, name in _first_values(rows).items()})
        .withColumn("kept", F.max("not_self").over(whole))
        .withColumn("next_sign", F.lead("sign").over(ordered))
        .withColumn("next_time", F.lead("transaction_time").over(ordered))
        .withColumn("next_hash", F.lead("transaction_hash").over(ordered))
    )


def history_rows_by_length(rows: DataFrame, piece_seconds: int, spread: str | None = None) -> DataFrame:
    """``history_rows`` that cuts only histories of more than ``LONG_HISTORY`` rows
    into pieces.

    Nearly all histories are short, and one window orders them with one shuffle of
    their rows; pieces need several.  Rows are counted by a hash of the history, so
    the count moves two numbers per history.  Histories that share a hash with a long
    one are cut as well, which changes no result.  ``rows`` is read three times.
    """
    history = F.xxhash64(*HISTORY_KEY, *([spread] if spread else []))
    long = (
        rows.groupBy(history.alias("_long")).agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > LONG_HISTORY)
        .select("_long")
    )
    short_rows = rows.join(F.broadcast(long), history == F.col("_long"), "left_anti")
    long_rows = rows.join(F.broadcast(long), history == F.col("_long"), "left_semi")
    return history_rows(short_rows, spread).unionByName(history_rows(long_rows, spread, piece_seconds))


def with_direction(rows: DataFrame) -> DataFrame:
    """Wallet rows with ``sign``, +1 into the wallet and -1 out of it, and ``not_self``:
    sender and recipient differ, ignoring case."""
    if "not_self" in rows.columns:
        return rows
    self_transfer = F.coalesce(F.lower("from_address") == F.lower("to_address"), F.lit(False))
    return rows.withColumns(
        {
            "sign": F.when(F.col("to_address") == F.col("address"), 1).otherwise(-1),
            "not_self": ~self_transfer,
        }
    )


def _first_values(rows: DataFrame) -> dict[str, str]:
    """Columns whose value in a history's first row is kept, and under which name."""
    names = {"from_address": "first_from", "transaction_time": "first_time", "contract_name": "first_name"}
    return {c: name for c, name in names.items() if c in rows.columns}


def _history_rows_in_pieces(rows: DataFrame, keys: list[str], piece_seconds: int) -> DataFrame:
    """``history_rows`` without ordering any history in one task as a whole.

    Each history is cut into pieces of ``piece_seconds`` of transaction time
    (rows without a time form the first piece); a window orders each piece,
    and one row per piece, windowed per history, gives the rows before it,
    the history's first row and the next piece's first row.  Joined back on
    the piece key, which is also the window's partitioning, that needs no new
    shuffle of the rows.  The results equal one window over the whole history.
    The per-piece rows are a second read of ``rows``, so callers with an
    expensive ``rows`` plan should materialize it first.
    """
    width = int(piece_seconds) * 1_000_000
    piece_of_time = F.expr(
        f"(unix_micros(transaction_time) - pmod(unix_micros(transaction_time), {width})) div {width}"
    )
    firsts = _first_values(rows)
    # Struct keys compare null fields as equal, so a null contract or token id
    # is one history, and the piece key is a single non-null join column.
    pieced = rows.withColumn("_history", F.struct(*keys)).withColumn(
        "_piece", F.struct(F.col("_history").alias("h"), piece_of_time.alias("t"))
    )
    ordered = Window.partitionBy("_piece").orderBy(*history_order())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = (
        pieced.withColumn("_lseq", F.row_number().over(ordered))
        .withColumn("_lcount", F.count(F.lit(1)).over(whole))
        .withColumn("_lkept", F.max("not_self").over(whole))
        .withColumn("_lnext_sign", F.lead("sign").over(ordered))
        .withColumn("_lnext_time", F.lead("transaction_time").over(ordered))
        .withColumn("_lnext_hash", F.lead("transaction_hash").over(ordered))
    )
    heads = local.where(F.col("_lseq") == 1).select(
        "_history",
        "_piece",
        "_lcount",
        "_lkept",
        "sign",
        "transaction_hash",
        *firsts,
    )
    pieces = Window.partitionBy("_history").orderBy(F.col("_piece.t").asc_nulls_first())
    all_pieces = pieces.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    info = heads.select(
        "_piece",
        F.coalesce(
            F.sum("_lcount").over(pieces.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        *(F.first(c).over(all_pieces).alias(name) for c, name in firsts.items()),
        F.max("_lkept").over(all_pieces).alias("kept"),
        F.lead("sign").over(pieces).alias("_nsign"),
        F.lead("transaction_time").over(pieces).alias("_ntime"),
        F.lead("transaction_hash").over(pieces).alias("_nhash"),
    )
    last_in_piece = F.col("_lseq") == F.col("_lcount")

    def following(in_piece: str, next_piece: str) -> Column:
        return F.when(last_in_piece, F.col(next_piece)).otherwise(F.col(in_piece))

    return local.join(info, "_piece").select(
        *rows.columns,
        (F.col("_before") + F.col("_lseq")).cast("int").alias("seq"),
        *firsts.values(),
        "kept",
        following("_lnext_sign", "_nsign").alias("next_sign"),
        following("_lnext_time", "_ntime").alias("next_time"),
        following("_lnext_hash", "_nhash").alias("next_hash"),
    )


def _period_values(as_of: Column) -> dict[str, Column]:
    """Values of the period that starts at an odd history row.

    A period is read off its odd row and that row's successor.  Direction is
    not considered.  ``net_count`` sums the signs.  A pair lasts the whole days
    between its two times; a lone incoming row lasts until ``as_of``; a lone
    outgoing row or any missing time has no duration.
    """
    paired = F.col("next_sign").isNotNull()
    t0, t1 = F.col("transaction_time"), F.col("next_time")
    duration = F.when(paired, F.when(t0.isNotNull() & t1.isNotNull(), whole_days_between(t0, t1))).when(
        (F.col("sign") == 1) & t0.isNotNull(), whole_days_between(t0, as_of)
    )
    return {
        "period": ((F.col("seq") + 1) / 2).cast("int"),
        "net_count": (F.col("sign") + F.coalesce(F.col("next_sign"), F.lit(0))).cast("int"),
        "duration_days": duration,
        "minted": F.col("first_from").eqNullSafe(F.lit(ZERO_ADDRESS)),
        "transaction_hashes": F.filter(
            F.array("transaction_hash", "next_hash"), lambda h: h.isNotNull()
        ),
    }


def holding_periods(history: DataFrame, as_of: Column) -> DataFrame:
    """Pair each history's rows by position: rows 1-2 are period 1, 3-4 period 2.

    See ``_period_values``.  ``minted`` tells whether the history's first row
    came from the zero address; ``first_time`` is the history's first time
    (order of activity).
    """
    v = _period_values(as_of)
    return history.where(F.col("seq") % 2 == 1).select(
        *HISTORY_KEY,
        v["period"].alias("period"),
        F.col("first_name").alias("contract_name"),
        "token_standard",
        v["net_count"].alias("net_count"),
        v["duration_days"].alias("duration_days"),
        v["minted"].alias("minted"),
        v["transaction_hashes"].alias("transaction_hashes"),
        "first_time",
        "kept",
    )


# Null times order first.  Encoding a time as microseconds with this value for
# null keeps "least time, nulls first" a plain minimum over longs, so the
# roll-ups below are hash aggregates with map-side partial aggregation rather
# than sort-based aggregates over structs.  It lies far before any real time.
_NULL_TIME_MICROS = -(2**62)

# Long histories are ordered in pieces of this length, so no busy token needs a task of its own.
PIECE_SECONDS = 3600

# A history of at most this many rows is ordered as a whole: some tens of megabytes.
LONG_HISTORY = 100_000

# Buckets that split the pass-through rows of one history across window tasks.
PASS_THROUGH_BUCKETS = 256


def time_key(t: Column) -> Column:
    return F.coalesce(F.unix_micros(t), F.lit(_NULL_TIME_MICROS))


def with_roles(rows: DataFrame) -> DataFrame:
    """Tag wallet rows with the part they play: ``_windowed`` rows belong to complete
    non-fungible histories, ``_incomplete`` ones to histories that fail their wallet.
    ``_spread`` splits the rows that only pass through the history window."""
    fungible = is_fungible(F.col("token_standard"))
    complete = F.col("token_id").isNotNull() & F.col("contract_address").isNotNull()
    windowed = ~fungible & complete
    spread = F.when(windowed, F.lit(0)).otherwise(
        F.pmod(
            F.xxhash64("transaction_hash", "transaction_offset", "log_offset"),
            F.lit(PASS_THROUGH_BUCKETS),
        )
    )
    return (
        rows.withColumn("_windowed", windowed)
        .withColumn("_incomplete", ~fungible & ~complete)
        .withColumn("_spread", spread)
    )


def movements(rows: DataFrame) -> DataFrame:
    """The part of wallet rows that statistics read, tagged by ``with_roles``.

    Both parties' addresses shrink to ``sign``, ``not_self`` and, for mints only, the
    zero address as sender, which saves a third of the bytes that are moved.
    """
    minter = F.when(F.col("from_address") == F.lit(ZERO_ADDRESS), F.col("from_address"))
    return with_roles(with_direction(rows)).select(
        *HISTORY_KEY,
        "transaction_hash",
        "transaction_offset",
        "log_offset",
        "transaction_time",
        minter.alias("from_address"),
        "sign",
        "not_self",
        "_windowed",
        "_incomplete",
        "_spread",
    )


def wallet_contract_rollup(rows: DataFrame, as_of: Column, piece_seconds: int | None = PIECE_SECONDS) -> DataFrame:
    """Roll a ledger's wallet rows up per (wallet, contract, incomplete
    history): the partial statistics that ``wallet_summary`` and
    ``collection_holders`` finish.

    ``rows`` come from ``wallet_rows`` with ``token_standard`` attached.  Every
    row plays one role:

    * rows of complete (token id and contract present), non-fungible
      histories are ordered by the history window; each odd row of a kept
      history starts a holding period;
    * rows of incomplete non-fungible histories fail their wallet if the
      history is kept; only its kept flag and first time matter, so they are
      grouped, not ordered;
    * rows of fungible contracts only make their wallet appear (zero counts).

    All roles share one scan, one ledger dedup and one window pass.  Rows that
    only pass through the window are spread over ``PASS_THROUGH_BUCKETS``
    partitions per history, so a fungible "token" (its id is the recipient)
    received by a busy wallet never lands in one task.  One grouped aggregate
    per (wallet, contract, incomplete history) then collapses rows map-side.
    ``bad_key`` orders a group's failing history: among failing histories the
    one with the least first time (nulls first) names the reason, a missing
    token id winning ties.
    """
    moved = movements(rows)
    if piece_seconds:
        # Telling long histories from short ones reads the rows again: cut the lineage
        # once, in the shared checkpoint folder, so the ledger is deduplicated once.
        shared_work_dir(moved.sparkSession)
        history = history_rows_by_length(moved.checkpoint(), piece_seconds, spread="_spread")
    else:
        history = history_rows(moved, spread="_spread")
    v = _period_values(as_of)
    starts = F.col("_windowed") & F.col("kept") & (F.col("seq") % 2 == 1)
    incomplete = F.col("_incomplete")
    contributions = history.select(
        "address",
        "contract_address",
        # Incomplete histories are told apart by token id; every other row
        # groups per (wallet, contract).
        F.when(incomplete, F.struct(F.col("token_id").alias("token_id"))).alias("_history"),
        starts.alias("_start"),
        F.when(starts, v["net_count"]).alias("_net"),
        F.when(starts, v["duration_days"]).alias("_days"),
        F.when(starts, v["minted"]).alias("_minted"),
        F.when(starts, time_key(F.col("first_time"))).alias("_first_key"),
        F.when(incomplete, F.col("not_self")).alias("_inc_kept"),
        F.when(incomplete, time_key(F.col("transaction_time"))).alias("_inc_time"),
    )
    positive = F.col("_net") > 0
    per_group = contributions.groupBy("address", "contract_address", "_history").agg(
        F.sum(F.when(positive, F.col("_net"))).alias("_tokens"),
        F.count(F.when(F.col("_start"), F.lit(1))).alias("_periods"),
        F.count(F.when(F.col("_minted"), F.lit(1))).alias("_mints"),
        F.min("_days").alias("_dmin"),
        F.max("_days").alias("_dmax"),
        F.sum("_days").alias("_dsum"),
        F.count("_days").alias("_dcount"),
        F.min(F.when(positive, F.col("_first_key"))).alias("_first_held"),
        F.max("_inc_kept").alias("_inc_kept"),
        F.min("_inc_time").alias("_inc_time"),
    )
    # Failing history key: first time, then 0 for a missing token id and 1 for
    # a missing contract, so the least key names the wallet's reason.
    bad_key = F.when(
        F.col("_inc_kept"),
        F.col("_inc_time") * 2 + F.when(F.col("_history.token_id").isNull(), 0).otherwise(1),
    )
    return per_group.withColumn("bad_key", bad_key)


def wallet_summary(rows: DataFrame, as_of: Column, piece_seconds: int | None = PIECE_SECONDS) -> DataFrame:
    """Roll a ledger's wallet rows up to one row per wallet: the statistics
    and, for wallets that fail, the reason (see ``wallet_contract_rollup``)."""
    return wallet_totals(wallet_contract_rollup(rows, as_of, piece_seconds), ["address"])


def wallet_totals(per_group: DataFrame, keys: list[str]) -> DataFrame:
    """Finish the partial statistics per contract to one row per ``keys``."""
    held = F.when(
        F.col("_first_held").isNotNull(),
        F.struct(F.col("_first_held").alias("t"), F.col("contract_address").alias("c")),
    )
    per_wallet = per_group.groupBy(*keys).agg(
        F.sum("_tokens").alias("_tokens"),
        F.sum("_periods").alias("_periods"),
        F.sum("_mints").alias("_mints"),
        F.min("_dmin").alias("_dmin"),
        F.max("_dmax").alias("_dmax"),
        F.sum("_dsum").alias("_dsum"),
        F.sum("_dcount").alias("_dcount"),
        F.sort_array(F.collect_list(held)).alias("_held"),
        F.min("bad_key").alias("_bad"),
    )
    contracts_held = F.transform("_held", lambda h: h["c"])
    return per_wallet.select(
        *keys,
        F.when(F.col("_dcount") > 0, F.col("_dsum") / F.col("_dcount")).cast("double").alias(
            "hold_time_avg"
        ),
        F.col("_dmax").cast("int").alias("hold_time_max"),
        F.col("_dmin").cast("int").alias("hold_time_min"),
        F.col("_mints").cast("int").alias("mints"),
        F.col("_periods").cast("int").alias("transactions"),
        F.coalesce(F.col("_tokens"), F.lit(0)).cast("int").alias("tokens"),
        contracts_held.alias("asset_contracts"),
        F.size(contracts_held).cast("int").alias("asset_contract_count"),
        F.when(F.col("_bad").bitwiseAND(1) == 0, F.lit(REASON_MISSING_TOKEN))
        .when(F.col("_bad").isNotNull(), F.lit(REASON_MISSING_CONTRACT))
        .alias("reject_reason"),
    )


def collection_holders(rows: DataFrame, as_of: Column, piece_seconds: int | None = PIECE_SECONDS) -> DataFrame:
    """Per contract, how many wallets hold its tokens now and how many tokens
    they hold, over the wallets that get statistics.

    A wallet holds a contract's tokens when the positive net counts of its
    periods in that contract sum above zero (the ``tokens`` of
    ``wallet_stats``, split by contract).  Failing wallets are left out by a
    window over each wallet's groups, so the roll-up is read once; the final
    group-by per contract aggregates partially before its shuffle, so a
    collection held by a large share of wallets is not gathered in one task.
    """
    per_group = wallet_contract_rollup(rows, as_of, piece_seconds)
    wallet_fails = F.min("bad_key").over(Window.partitionBy("address"))
    return (
        per_group.withColumn("_wallet_bad", wallet_fails)
        .where(F.col("_wallet_bad").isNull() & (F.col("_tokens") > 0))
        .groupBy("contract_address")
        .agg(F.count(F.lit(1)).cast("int").alias("holders"), F.sum("_tokens").cast("long").alias("tokens"))
    )


STATS_COLUMNS = [
    "address",
    "hold_time_avg",
    "hold_time_max",
    "hold_time_min",
    "mints",
    "transactions",
    "tokens",
    "asset_contracts",
    "asset_contract_count",
]


def wallet_stats(summary: DataFrame) -> DataFrame:
    """Statistics of wallets that do not fail."""
    return summary.where(F.col("reject_reason").isNull()).select(*STATS_COLUMNS)


def wallet_rejects(summary: DataFrame) -> DataFrame:
    """Wallets that fail, with the reason."""
    return summary.where(F.col("reject_reason").isNotNull()).select(
        "address", F.col("reject_reason").alias("reason")
    )
