"""Card balances over a period, from summaries that merge.

A balance at the end of a day is the opening balance plus all amounts up to that
day.  Rows are first summed per card and day, which any number of tasks can do in
parts, also for a busy card.  A card then has at most one sum for each day of the
period: the amounts of a day count in the average once for every day that is left
of it, and the highest balance lies at the first day or at one that has rows.  So
days without rows are never written out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import event_time, utc_date
from ..policy import APPROVED, PENDING
from ..schemas import MONEY_SQL


def balances_over_period(ledger: DataFrame, cards: DataFrame, first: date, last: date) -> DataFrame:
    """``card_id``, ``average_balance`` and ``highest_balance`` of the ends of all
    days from ``first`` to ``last`` (UTC), for every row of ``cards``, and
    ``undated_amount``, the accepted amounts without a readable time."""
    days = (last - first).days + 1
    since = F.datediff(utc_date(event_time(F.col("timestamp"))), F.lit(first))
    # Rows from before the period are there from its first day.
    day = F.when(since < 0, 0).otherwise(since)
    accepted = ledger.where(F.col("status").isin(PENDING, APPROVED) & F.col("card_id").isNotNull())
    per_day = accepted.groupBy("card_id", day.alias("day")).agg(F.sum("amount").alias("amount"))
    dated = F.col("day") < days
    summary = per_day.groupBy("card_id").agg(
        F.array_sort(F.collect_list(F.when(dated & F.col("amount").isNotNull(), F.struct("day", "amount")))).alias("moves"),
        F.sum(F.when(F.col("day").isNull(), F.col("amount"))).alias("undated"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    moves = F.coalesce("moves", F.expr("array()"))
    weighted = F.aggregate(moves, zero, lambda sum_, m: (sum_ + m["amount"] * (days - m["day"])).cast("decimal(38,2)"))
    # Until a first row later than the first day, the balance is the opening one.
    start = F.when(F.coalesce(F.get(moves, F.lit(0))["day"] == 0, F.lit(False)), F.lit(None)).otherwise(zero)

    def rise(state, m):
        now = (state["now"] + m["amount"]).cast("decimal(38,2)")
        return F.struct(now.alias("now"), F.greatest(state["high"], now).alias("high"))

    high = F.aggregate(moves, F.struct(zero.alias("now"), start.cast("decimal(38,2)").alias("high")), rise, lambda s: s["high"])
    opening = F.coalesce("current_balance", zero)
    return cards.select("card_id", "current_balance").join(summary, "card_id", "left").select(
        "card_id",
        F.round(opening + weighted / days, 2).cast(MONEY_SQL).alias("average_balance"),
        (opening + high).cast(MONEY_SQL).alias("highest_balance"),
        F.coalesce("undated", zero).cast(MONEY_SQL).alias("undated_amount"),
    )
