"""Settlement: approve pending ledger rows, post them to card balances,
rescore customers by credit usage and cut limits of falling scores.

Settlement is a pure function of a ledger and a card snapshot, so reruns
agree.  The plan has two aggregations - net amount per card (partial
aggregation before the shuffle, so a hot card costs one row per map task)
and exposure per customer - and joins whose sides Catalyst sizes itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import new_limit, score_change
from ..policy import APPROVED, DEFAULT_POLICY, PENDING, Policy
from ..schemas import CARD_COLUMNS, MONEY_SQL



def _zero():
    return F.lit(0).cast(MONEY_SQL)


def approve_pending(ledger: DataFrame) -> DataFrame:
    """Status exactly ``pending`` becomes ``approved``; nothing else changes."""
    status = F.when(F.col("status") == PENDING, F.lit(APPROVED)).otherwise(F.col("status"))
    return ledger.select(*[status.alias(c) if c == "status" else F.col(c) for c in ledger.columns])


def card_net_amounts(approved_ledger: DataFrame) -> DataFrame:
    """``card_id, net_amount, approved_rows`` over ``approved`` rows with a
    card id; null amounts count as rows but add nothing."""
    return (
        approved_ledger.where((F.col("status") == APPROVED) & F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            F.coalesce(F.sum("amount"), _zero()).cast(MONEY_SQL).alias("net_amount"),
            F.count(F.lit(1)).alias("approved_rows"),
        )
    )


def settlement_balances(net: DataFrame, live_cards: DataFrame) -> DataFrame:
    """``card_id, net_amount, live_balance, new_balance`` for every card with
    approved rows; a card absent from ``live_cards`` starts from 0."""
    live = live_cards.select("card_id", F.col("current_balance").alias("_live"))
    return net.join(live, "card_id", "left").select(
        "card_id",
        "net_amount",
        F.coalesce(F.col("_live"), _zero()).alias("live_balance"),
        (F.coalesce(F.col("_live"), _zero()) + F.col("net_amount")).cast(MONEY_SQL).alias("new_balance"),
    )


def settled_cards(cards: DataFrame, balances: DataFrame) -> DataFrame:
    """Overlay settled balances on the card snapshot: cards with approved
    rows take ``new_balance``; idle cards keep theirs; ledger cards absent
    from the snapshot drop out."""
    b = balances.select("card_id", F.col("new_balance").alias("_new"), F.lit(True).alias("_posted"))
    joined = cards.join(b, "card_id", "left")
    bal = F.when(F.col("_posted").isNotNull(), F.col("_new")).otherwise(F.col("current_balance"))
    return joined.select(*[bal.cast(MONEY_SQL).alias(c) if c == "current_balance" else F.col(c) for c in CARD_COLUMNS])


def customer_exposure(cards: DataFrame) -> DataFrame:
    """``customer_id, total_balance, total_limit, card_count`` per distinct
    ``customer_id`` of the cards, nulls counted as 0."""
    return cards.groupBy("customer_id").agg(
        F.coalesce(F.sum("current_balance"), _zero()).cast(MONEY_SQL).alias("total_balance"),
        F.coalesce(F.sum("credit_limit"), _zero()).cast(MONEY_SQL).alias("total_limit"),
        F.count(F.lit(1)).alias("card_count"),
    )


def customer_scores(customers: DataFrame, exposure: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``customer_id, old_score, score_change, credit_score`` per customer;
    the change is null for customers without cards, whose score stays."""
    e = exposure.select(
        "customer_id",
        score_change(F.col("total_balance"), F.col("total_limit"), policy).alias("score_change"),
    )
    return customers.select("customer_id", "credit_score").join(e, "customer_id", "left").select(
        "customer_id",
        F.col("credit_score").alias("old_score"),
        "score_change",
        (F.col("credit_score") + F.coalesce(F.col("score_change"), F.lit(0))).cast("int").alias("credit_score"),
    )


def card_limits(cards: DataFrame, scores: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cards with ``old_limit`` and the cut ``credit_limit``: every card of a
    customer whose score fell is cut; cards of unknown customers are not."""
    falls = scores.where(F.col("score_change") < 0).select("customer_id", "score_change")
    joined = cards.join(falls, "customer_id", "left")
    return joined.select(
        *[c for c in cards.columns],
        F.col("score_change"),
        new_limit(F.col("credit_limit"), F.col("score_change"), policy).alias("new_limit"),
    )


@dataclass
class Settlement:
    approved_ledger: DataFrame
    net: DataFrame
    balances: DataFrame
    cards_settled: DataFrame
    exposure: DataFrame
    scores: DataFrame
    cards_final: DataFrame


def settle(
    ledger: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    live_cards: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> Settlement:
    """Settle ``ledger`` against the opening ``cards`` snapshot.

    ``live_cards`` is the table whose balances the net amounts are added to;
    by default the opening snapshot, so each amount is posted once.  Passing
    the live table a stream has already raised reproduces double posting.
    """
    approved = approve_pending(ledger)
    net = card_net_amounts(approved)
    balances = settlement_balances(net, cards if live_cards is None else live_cards)
    posted = settled_cards(cards, balances)
    exposure = customer_exposure(posted)
    scores = customer_scores(customers, exposure, policy)
    limited = card_limits(posted, scores, policy)
    final = limited.select(
        *[F.col("new_limit").alias(c) if c == "credit_limit" else F.col(c) for c in CARD_COLUMNS]
    )
    return Settlement(approved, net, balances, posted, exposure, scores, final)


def settle_customers(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """The customer table with rescored ``credit_score``."""
    s = scores.select("customer_id", F.col("credit_score").alias("_new"))
    return customers.join(s, "customer_id", "left").select(
        *[F.col("_new").alias(c) if c == "credit_score" else F.col(c) for c in customers.columns]
    )


def reconcile(settled: DataFrame, live: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every card of the three tables: its balance after the last settlement and
    in the live table (null if unknown), the ``unsettled_net`` that the next
    settlement will post, and what that leaves ``unexplained``.  One aggregate
    over all rows, so a busy card is one row per map task."""
    money = lambda name: F.lit(None).cast(MONEY_SQL).alias(name)
    names = ["settled_balance", "live_balance", "unsettled_net"]

    def part(df: DataFrame, name: str, value: str) -> DataFrame:
        return df.select("card_id", *[F.col(value).cast(MONEY_SQL).alias(n) if n == name else money(n) for n in names])

    rows = (
        part(settled, "settled_balance", "current_balance")
        .unionByName(part(live, "live_balance", "current_balance"))
        .unionByName(part(ledger.where(F.col("status") == PENDING), "unsettled_net", "amount"))
    )
    total = rows.where("card_id IS NOT NULL").groupBy("card_id").agg(*[F.sum(n).cast(MONEY_SQL).alias(n) for n in names])
    known = {n: F.coalesce(F.col(n), _zero()) for n in names}
    unexplained = known["live_balance"] - known["settled_balance"] - known["unsettled_net"]
    return total.select(
        "card_id", "settled_balance", "live_balance", known["unsettled_net"].cast(MONEY_SQL).alias("unsettled_net"),
        unexplained.cast(MONEY_SQL).alias("unexplained"),
    )
