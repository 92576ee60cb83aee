"""End-to-end cycles: authorise, settle, rescore, cut limits and serve."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import new_limit, score_change
from ..functions.text import event_time, utc_date
from ..operators import settle as st
from ..operators.authorize import authorize
from ..operators.cycles import daily_cycle_summary
from ..operators.profile import card_profile
from ..policy import DECLINED, PENDING
from ..schemas import MONEY_SQL
from ..sources.tables import Tables, run_dir
from .settlement import write_settlement

CARD_RESULT = ["card_id", "customer_id", "current_balance", "credit_limit"]


def _authorize_and_write(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Authorise the transaction file, write ledger and rejects, and return
    the written ledger (so settlement reads it instead of re-running the
    fold)."""
    result = authorize(t.transactions, card_profile(t.cards, t.customers))
    result.ledger.write.parquet(os.path.join(out, "ledger"))
    result.rejects.write.parquet(os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "ledger"))


def _cycle(spark: SparkSession, data_dir: str, double_post: bool) -> DataFrame:
    t = Tables(spark, data_dir)
    out = run_dir(spark, "cycle-double-post" if double_post else "cycle")
    ledger = _authorize_and_write(spark, t, out)
    cards, customers = t.cards, t.customers
    live = None
    if double_post:
        # The stream already wrote every accepted amount through to the
        # card table (opening balance plus accepted amounts); settlement
        # then adds the same amounts again.
        net = st.card_net_amounts(st.approve_pending(ledger))
        live = st.settled_cards(cards, st.settlement_balances(net, cards))
    s = st.settle(ledger, cards, customers, live_cards=live)
    version = write_settlement(spark, s, cards, customers, out)
    return spark.read.parquet(os.path.join(version, "cards")).select(*CARD_RESULT)


def full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorise the transaction file, settle the ledger against the opening
    snapshot (each amount posted once), rescore, cut limits, and commit the
    card and customer tables.  Returns final balances and limits."""
    return _cycle(spark, data_dir, double_post=False)


def full_cycle_double_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same cycle in the documented run order, where settlement adds the
    accepted amounts onto balances the stream already raised."""
    return _cycle(spark, data_dir, double_post=True)


def limit_stress_projection(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """Scores and limits after ``rounds`` rescoring rounds with balances held
    at their opening values, each round using the previous round's limits."""
    t = Tables(spark, data_dir)
    cards = t.cards.select("card_id", "customer_id", "current_balance", "credit_limit")
    scores = t.customers.select("customer_id", F.col("credit_score").alias("score"))
    for _ in range(rounds):
        exposure = st.customer_exposure(cards).select(
            "customer_id", score_change(F.col("total_balance"), F.col("total_limit")).alias("change")
        )
        owned = exposure.join(scores.select("customer_id"), "customer_id")
        scores = scores.join(exposure, "customer_id", "left").select(
            "customer_id", (F.col("score") + F.coalesce(F.col("change"), F.lit(0))).cast("int").alias("score")
        )
        cards = cards.join(owned, "customer_id", "left").select(
            "card_id", "customer_id", "current_balance", new_limit(F.col("credit_limit"), F.col("change")).alias("credit_limit")
        )
    return cards.join(scores, "customer_id", "left").select(
        "card_id",
        "customer_id",
        F.col("credit_limit").alias("limit_round3"),
        F.col("score").alias("owner_score_round3"),
    )


def daily_cycles_stepwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorise, settle, rescore and cut limits one UTC event day at a time,
    each day starting from the previous day's balances, limits and scores,
    as one batch of jobs per day that also keeps every day's ledger, cards
    and customers under the run folder.

    Transactions are tagged with their event day once and written
    partitioned by day, so each day's authorisation reads only its own
    partition; each day's cards and customers are written before the next
    day reads them, which keeps every day's plan short.  Transactions
    without a readable event time carry no day and are not settled.
    Returns one row per day: transactions judged, accepted and declined
    rows, approved amount, customers whose score fell, cards cut, and the
    closing total balance and limit."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "daily-cycles")
    by_day = os.path.join(out, "transactions_by_day")
    t.transactions.withColumn("day", utc_date(event_time(F.col("timestamp")))).where(
        F.col("day").isNotNull()
    ).write.partitionBy("day").parquet(by_day)
    days = [r.day for r in spark.read.parquet(by_day).select("day").distinct().orderBy("day").collect()]
    cards_path = os.path.join(out, "cards", "day=start")
    customers_path = os.path.join(out, "customers", "day=start")
    t.cards.write.parquet(cards_path)
    t.customers.write.parquet(customers_path)
    for day in days:
        cards = spark.read.parquet(cards_path)
        customers = spark.read.parquet(customers_path)
        tx = spark.read.parquet(by_day).where(F.col("day") == F.lit(day)).drop("day")
        ledger = authorize(tx, card_profile(cards, customers)).ledger
        s = st.settle(ledger, cards, customers)
        cards_path = os.path.join(out, "cards", f"day={day}")
        customers_path = os.path.join(out, "customers", f"day={day}")
        s.cards_final.write.parquet(cards_path)
        st.settle_customers(customers, s.scores).write.parquet(customers_path)
        day_cards = spark.read.parquet(cards_path)
        moved = s.cards_settled.select("card_id", F.col("credit_limit").alias("_old")).join(
            day_cards.select("card_id", "credit_limit", "current_balance"), "card_id"
        )
        summary = ledger.agg(
            F.lit(day).alias("day"),
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.when(F.col("status") == PENDING, 1)).alias("accepted"),
            F.count(F.when(F.col("status") == DECLINED, 1)).alias("declined"),
            F.coalesce(F.sum(F.when(F.col("status") == PENDING, F.col("amount"))), F.lit(0))
            .cast(MONEY_SQL)
            .alias("approved_amount"),
        ).select(
            "*",
            s.scores.agg(F.count(F.when(F.col("score_change") < 0, 1))).scalar().alias("customers_falling"),
            moved.agg(F.count(F.when(~F.col("_old").eqNullSafe(F.col("credit_limit")), 1))).scalar().alias("cards_cut"),
            day_cards.agg(F.sum("current_balance")).scalar().cast(MONEY_SQL).alias("total_balance"),
            day_cards.agg(F.sum("credit_limit")).scalar().cast(MONEY_SQL).alias("total_limit"),
        )
        summary.write.parquet(os.path.join(out, "summary", f"day_{day}"))
    return spark.read.parquet(os.path.join(out, "summary", "*")).orderBy("day")


def daily_settlement_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month settled day by day, each day starting from the previous
    day's balances, limits and scores, computed in one partitioned pass
    (see ``operators.cycles``).  One summary row per UTC event day."""
    t = Tables(spark, data_dir)
    return daily_cycle_summary(t.transactions, t.cards, t.customers)


__all__ = [
    "daily_cycles_stepwise",
    "daily_settlement_cycles",
    "full_cycle",
    "full_cycle_double_post",
    "limit_stress_projection",
]
