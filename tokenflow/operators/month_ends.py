"""Wallet statistics at every month end, from one ordering of the histories.

The rows up to a month's end are the beginning of each history's order, so
positions and holding periods are the same for all months.  Only two things change
over time: a period is open until its second row arrives, and a history counts from
its first transfer to someone else on.  Each period therefore becomes at most two
spans of months with constant values, one open and one closed.  Spans are summed per
wallet and contract before they are expanded to single months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenflow.functions.columns import MICROS_PER_DAY, whole_days_between
from tokenflow.functions.constants import ZERO_ADDRESS
from tokenflow.functions.longnum import whole_quotient
from tokenflow.operators import holdings as H
from tokenflow.operators.ledger import KEY_COLUMNS


def _whole_day(t: Column) -> Column:
    """Days from 1970 to the UTC day of ``t``."""
    micros = F.unix_micros(t)
    return whole_quotient(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), MICROS_PER_DAY)


def utc_month(t: Column) -> Column:
    """Months from year 0 to the UTC month of ``t``."""
    day = F.date_from_unix_date(_whole_day(t).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def end_day(month: Column) -> Column:
    """Days from 1970 to the first day after ``month``."""
    following = month + 1
    year = F.floor(following / 12).cast("int")
    return F.unix_date(F.make_date(year, following - year * 12 + 1, F.lit(1)))


def _span(first: Column, last: Column, **values: Column) -> Column:
    types = {
        "contract_address": "string",
        "net": "int",
        "days": "long",
        "open_day": "long",
        "minted": "boolean",
        "held_since": "long",
        "period": "boolean",
        "fails": "boolean",
    }
    fields = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in types.items()]
    return F.struct(first.cast("int").alias("first_month"), last.cast("int").alias("last_month"), *fields)


def _slim(moved: DataFrame) -> DataFrame:
    """Movements without what is not read here: of rows outside complete histories only
    the wallet, the time and the flags are.  Each of them is a group of its own.

    The contract stays: rows that a join has just dealt out by it need no new shuffle."""
    unread = ["token_id", *KEY_COLUMNS, "from_address"]
    columns = {c: F.when(F.col("_windowed"), F.col(c)) for c in unread}
    own_group = F.when(F.col("_windowed"), F.lit(0)).otherwise(F.xxhash64(*KEY_COLUMNS))
    return moved.withColumns({**columns, "_spread": own_group})


def month_spans(rows: DataFrame, first_month: int | Column, last_month: int | Column) -> DataFrame:
    """Spans of months with what they add to a wallet's statistics.

    A wallet appears from the month of its first row on.  Periods show their wallet
    themselves, so only a history that does not count yet, and rows outside complete
    histories, need a span for that.  Rows without a time belong to all months.
    ``open_day`` is the day from which an open period's whole days count.
    """
    last = F.lit(last_month)
    not_self = F.col("not_self")
    month = F.coalesce(utc_month(F.col("transaction_time")), F.lit(first_month))
    history = H.history_rows(_slim(H.movements(rows)), spread="_spread").withColumn("_month", month)
    whole = Window.partitionBy(*H.HISTORY_KEY, "_spread")
    history = history.withColumn("_kept_from", F.min(F.when(not_self, F.col("_month"))).over(whole))

    t0, t1 = F.col("transaction_time"), F.col("next_time")
    paired = F.col("next_sign").isNotNull()
    closes = F.coalesce(utc_month(t1), F.lit(first_month))
    starts = F.col("_windowed") & F.col("_kept_from").isNotNull() & (F.col("seq") % 2 == 1)
    partial_day = F.when(F.pmod(F.unix_micros(t0), F.lit(MICROS_PER_DAY)) > 0, 1).otherwise(0)
    common = {
        "contract_address": F.col("contract_address"),
        "minted": F.col("first_from").eqNullSafe(F.lit(ZERO_ADDRESS)),
        "held_since": H.time_key(F.col("first_time")),
        "period": F.lit(True),
    }
    before_kept = F.when(F.col("_windowed"), F.col("_kept_from") - 1)
    seen = _span(F.col("_month"), F.coalesce(before_kept, last), fails=F.col("_incomplete") & not_self)
    opened = _span(
        F.greatest("_month", "_kept_from"),
        F.when(paired, closes - 1).otherwise(last),
        net=F.col("sign"),
        open_day=F.when(F.col("sign") == 1, _whole_day(t0) + partial_day),
        **common,
    )
    closed = _span(
        F.greatest(closes, F.col("_kept_from")),
        last,
        net=F.col("sign") + F.col("next_sign"),
        days=whole_days_between(t0, t1),
        **common,
    )
    first_seen = ~F.col("_windowed") | (F.col("seq") == 1)
    spans = F.array(F.when(first_seen, seen), F.when(starts, opened), F.when(starts & paired, closed))
    return history.select("address", F.explode(spans).alias("s")).select("address", "s.*").where(
        F.col("first_month") <= F.col("last_month")
    )


def month_end_stats(rows: DataFrame, first_month: int | Column, last_month: int | Column) -> DataFrame:
    """``wallet_stats`` of every month from ``first_month`` to ``last_month``, each as
    of the first instant after it; ``rows`` as for ``holdings.wallet_summary``.

    The spans are moved once, to the task of their wallet.  Single months are made and
    summed there: they are many times as many and are never shuffled.  The number of
    those tasks is fixed, since the spans' size says little about that of the months.
    """
    held = F.col("net") > 0
    # Spans without a period only show their wallet: the earliest stands for all that end together.
    period_start = F.when(F.col("period"), F.col("first_month"))
    per_span = (
        month_spans(rows, first_month, last_month)
        .groupBy("address", "contract_address", "last_month", "fails", period_start.alias("_period_start"))
        .agg(
            F.min("first_month").alias("first_month"),
            F.sum(F.when(held, F.col("net"))).alias("_tokens"),
            F.count("period").alias("_periods"),
            F.count(F.when(F.col("minted"), 1)).alias("_mints"),
            F.min("days").alias("least"),
            F.max("days").alias("most"),
            F.sum("days").alias("total"),
            F.count("days").alias("closed"),
            F.min("open_day").alias("first_open"),
            F.max("open_day").alias("last_open"),
            F.sum("open_day").alias("open_total"),
            F.count("open_day").alias("open"),
            F.min(F.when(held, F.col("held_since"))).alias("_first_held"),
        )
    )
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = end_day(F.col("month"))
    open_days = F.col("open") * end - F.coalesce(F.col("open_total"), F.lit(0))
    per_contract = (
        per_span.repartition(tasks, "address")
        .withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .groupBy("month", "address", "contract_address")
        .agg(
            *(F.sum(c).alias(c) for c in ("_tokens", "_periods", "_mints")),
            F.min(F.least(F.col("least"), end - F.col("last_open"))).alias("_dmin"),
            F.max(F.greatest(F.col("most"), end - F.col("first_open"))).alias("_dmax"),
            F.sum(F.coalesce(F.col("total"), F.lit(0)) + open_days).alias("_dsum"),
            F.sum(F.col("closed") + F.col("open")).alias("_dcount"),
            F.min("_first_held").alias("_first_held"),
            F.min(F.when(F.col("fails"), 0)).alias("bad_key"),
        )
    )
    summary = H.wallet_totals(per_contract, ["month", "address"])
    return summary.where(F.col("reject_reason").isNull()).select(
        F.date_from_unix_date(end_day(F.col("month")) - 1).alias("month_end"), *H.STATS_COLUMNS
    )
