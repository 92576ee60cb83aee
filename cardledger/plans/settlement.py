"""Settlement and rescoring queries, and the settlement job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import cut_factor_label, new_limit, usage_pct
from ..operators import settle as st
from ..policy import APPROVED, PENDING
from ..schemas import LEDGER_COLUMNS, MONEY_SQL
from ..sources.jdbc import update_by_key
from ..sources.snapshots import commit_tables
from ..sources.tables import Tables, run_dir


def _settlement(spark: SparkSession, data_dir: str) -> st.Settlement:
    t = Tables(spark, data_dir)
    return st.settle(t.ledger, t.cards, t.customers)


def approve_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with every ``pending`` row approved for settlement."""
    return st.approve_pending(Tables(spark, data_dir).ledger)


def card_net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed approved amount and approved row count per card."""
    return _settlement(spark, data_dir).net


def settlement_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net approved amount added to each card's opening balance."""
    return _settlement(spark, data_dir).balances


def cards_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card table after posting: active cards carry settled balances."""
    return _settlement(spark, data_dir).cards_settled


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled balance, limit and card count per customer, before cuts."""
    return _settlement(spark, data_dir).exposure


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old score, usage-based change and new score per customer."""
    return _settlement(spark, data_dir).scores


def card_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new limit of every card after settlement rescoring."""
    s = _settlement(spark, data_dir)
    return s.cards_final.select("card_id", "customer_id", "credit_limit").join(
        s.cards_settled.select("card_id", F.col("credit_limit").alias("old_limit")), "card_id"
    ).select("card_id", "customer_id", "old_limit", "credit_limit")


def credit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit usage per card-holding customer from opening balances."""
    e = st.customer_exposure(Tables(spark, data_dir).cards)
    return e.select(
        "customer_id",
        "total_balance",
        "total_limit",
        usage_pct(F.col("total_balance"), F.col("total_limit")).alias("usage_pct"),
    )


def score_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer rescored from opening balances (no settlement);
    customers without cards keep their score (change 0)."""
    t = Tables(spark, data_dir)
    s = st.customer_scores(t.customers, st.customer_exposure(t.cards))
    change = F.coalesce(F.col("score_change"), F.lit(0))
    return s.select(
        "customer_id",
        F.col("old_score").alias("credit_score"),
        change.cast("int").alias("score_change"),
        (F.col("old_score") + change).cast("int").alias("new_score"),
    )


def limit_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card's limit after the opening-balance rescoring of its owner."""
    t = Tables(spark, data_dir)
    scores = st.customer_scores(t.customers, st.customer_exposure(t.cards))
    owner = scores.where(F.col("score_change").isNotNull()).select("customer_id", "score_change")
    return t.cards.select("card_id", "customer_id", "credit_limit").join(owner, "customer_id", "left").select(
        "card_id",
        "customer_id",
        "credit_limit",
        "score_change",
        new_limit(F.col("credit_limit"), F.col("score_change")).alias("new_limit"),
    )


def approved_report_of(approved_ledger: DataFrame, cards: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        approved_ledger.where(F.col("status") == APPROVED)
        .select("card_id", "transaction_id", "amount", "status")
        .join(cards.select("card_id", "customer_id", "card_number"), "card_id")
        .join(customers.select("customer_id", "name"), "customer_id")
        .select("name", "card_number", "transaction_id", "amount", "status")
    )


def approved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved ledger rows with the cardholder's name and card number."""
    t = Tables(spark, data_dir)
    return approved_report_of(st.approve_pending(t.ledger), t.cards, t.customers)


def approved_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five approved rows with the smallest transaction ids, as the
    loader's check query shows them (a top-k, not a full sort)."""
    return approved_report(spark, data_dir).orderBy("transaction_id", "amount", "card_number").limit(5)


def latest_pending_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's last accepted running balance in the ledger, i.e. what
    the stream leaves in the live card table."""
    ledger = Tables(spark, data_dir).ledger
    return latest_balances(ledger)


def latest_balances(ledger: DataFrame) -> DataFrame:
    """``card_id, last_transaction_id, balance`` from accepted rows; ties on
    the last id keep the largest balance.  One partial aggregate."""
    accepted = ledger.where(
        F.col("status").isin(PENDING, APPROVED) & F.col("card_id").isNotNull() & F.col("pending_balance").isNotNull()
    )
    last = F.max(F.struct(F.col("transaction_id"), F.col("pending_balance")))
    return accepted.groupBy("card_id").agg(last.alias("_l")).select(
        "card_id",
        F.col("_l.transaction_id").alias("last_transaction_id"),
        F.col("_l.pending_balance").alias("balance"),
    )


def score_change_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by settlement score change, with their mean old score."""
    s = _settlement(spark, data_dir).scores.where(F.col("score_change").isNotNull())
    return s.groupBy("score_change").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("old_score").alias("avg_old_score")
    )


def limit_cut_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit cuts of settlement by reduction factor."""
    s = _settlement(spark, data_dir)
    falls = s.scores.where(F.col("score_change") < 0).select("customer_id", "score_change")
    cut = (
        s.cards_settled.join(falls, "customer_id")
        .where(F.col("credit_limit") >= 0)
        .select(
            cut_factor_label(F.col("score_change")).alias("factor"),
            F.col("credit_limit").alias("old"),
            new_limit(F.col("credit_limit"), F.col("score_change")).alias("new"),
        )
    )
    return cut.groupBy("factor").agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum("old").cast(MONEY_SQL).alias("old_total"),
        F.sum("new").cast(MONEY_SQL).alias("new_total"),
    )


def write_settlement(
    spark: SparkSession,
    s: st.Settlement,
    cards: DataFrame,
    customers: DataFrame,
    out: str,
    jdbc: tuple[str, dict[str, str]] | None = None,
) -> str:
    """Write the approved ledger (ten columns, source order) and commit the
    updated card and customer snapshots together; returns the version.

    With ``jdbc=(url, properties)`` the master tables in the database are
    also updated by key - cards' balance and limit, customers' score - in
    one transaction, from the committed snapshots."""
    s.approved_ledger.select(*LEDGER_COLUMNS).write.parquet(os.path.join(out, "approved_ledger"))
    version = commit_tables(
        spark,
        os.path.join(out, "master"),
        {"cards": s.cards_final, "customers": st.settle_customers(customers, s.scores)},
    )
    if jdbc is not None:
        url, properties = jdbc
        new_cards = spark.read.parquet(os.path.join(version, "cards"))
        new_customers = spark.read.parquet(os.path.join(version, "customers"))
        update_by_key(
            spark,
            url,
            properties,
            [
                ("cards", new_cards, "card_id", ["current_balance", "credit_limit"]),
                ("customers", new_customers, "customer_id", ["credit_score"]),
            ],
        )
    return version


def settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the ledger against the opening cards, rescore, cut limits,
    write the approved ledger and commit new card and customer snapshots.
    Returns the committed cards' balances and limits."""
    t = Tables(spark, data_dir)
    cards, customers = t.cards, t.customers
    s = st.settle(t.ledger, cards, customers)
    version = write_settlement(spark, s, cards, customers, run_dir(spark, "settlement"))
    return spark.read.parquet(os.path.join(version, "cards")).select(
        "card_id", "customer_id", "current_balance", "credit_limit"
    )


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose live balance is not the settled one plus what is still to be
    settled: an amount posted twice or never, or a missed write."""
    t = Tables(spark, data_dir)
    return st.reconcile(t.settled_cards, t.live_cards, t.ledger).where("unexplained <> 0")
