"""Authorisation queries: ZIPs, the decline rules one by one, the card
profile, the batch authoriser and its summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import zip_code
from ..operators.authorize import authorize, authorize_trials, enrich, reject_reason, with_precheck
from ..operators.profile import card_profile as build_card_profile
from ..operators.profile import customer_zips
from ..policy import DECLINED, PENDING, Policy
from ..schemas import MONEY_SQL
from ..sources.tables import Tables, run_dir


def _profile(t: Tables) -> DataFrame:
    return build_card_profile(t.cards, t.customers)


def customer_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's home ZIP, the input of the location rule."""
    return customer_zips(Tables(spark, data_dir).customers)


def merchant_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant ZIP of every transaction row, from its free-text location."""
    tx = Tables(spark, data_dir).transactions
    return tx.select("transaction_id", "location", zip_code(F.col("location")).alias("merchant_zip"))


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card lookup: limit, opening balance, owner found, owner's ZIP."""
    return _profile(Tables(spark, data_dir))


def zip_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each transaction's merchant is in the cardholder's ZIP region."""
    t = Tables(spark, data_dir)
    e = enrich(t.transactions, _profile(t))
    return e.select(
        "transaction_id",
        "card_id",
        "customer_zip",
        "merchant_zip",
        rules.zip_close(F.col("customer_zip"), F.col("merchant_zip")).alias("close"),
    )


def rule_negative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1 on every transaction row."""
    tx = Tables(spark, data_dir).transactions
    return tx.select(
        "transaction_id",
        "amount",
        "transaction_type",
        rules.negative_amount(F.col("amount"), F.col("transaction_type")).alias("fails"),
    )


def rule_large_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2 on every transaction row; unknown cards have limit 0."""
    t = Tables(spark, data_dir)
    e = enrich(t.transactions, _profile(t))
    return e.select(
        "transaction_id",
        "card_id",
        "amount",
        "credit_limit",
        rules.large_amount(F.col("amount"), F.col("credit_limit")).alias("fails"),
    )


def rule_far_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3 on every transaction row; a missing ZIP passes."""
    t = Tables(spark, data_dir)
    e = enrich(t.transactions, _profile(t))
    return e.select(
        "transaction_id",
        "customer_zip",
        "merchant_zip",
        rules.far_location(F.col("customer_zip"), F.col("merchant_zip")).alias("fails"),
    )


def precheck_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first failing balance-free rule of every judgeable row."""
    t = Tables(spark, data_dir)
    e = enrich(t.transactions, _profile(t))
    e = e.where(F.col("card_id").isNotNull() & F.col("amount").isNotNull())
    return with_precheck(e).select("transaction_id", "card_id", "precheck_reason")


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the transaction file that cannot be authorised, with why."""
    t = Tables(spark, data_dir)
    tx = t.transactions
    e = enrich(tx, _profile(t))
    return (
        e.select("transaction_id", "card_id", reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def authorized_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of the transaction file."""
    t = Tables(spark, data_dir)
    return authorize(t.transactions, _profile(t)).ledger


def authorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorisation job: judge the transaction file per card in
    transaction-id order, write the ledger and the rejects under a fresh
    run folder, and return the written ledger."""
    t = Tables(spark, data_dir)
    result = authorize(t.transactions, _profile(t))
    out = run_dir(spark, "authorize")
    result.ledger.write.parquet(os.path.join(out, "ledger"))
    result.rejects.write.parquet(os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "ledger"))


def decline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorisation outcomes by decline reason: rows, amount, cards."""
    t = Tables(spark, data_dir)
    ledger = authorize(t.transactions, _profile(t), columns=["card_id", "amount"]).ledger
    outcome = F.when(F.col("status") == PENDING, F.lit(PENDING)).otherwise(F.col("decline_reason"))
    return (
        ledger.groupBy(outcome.alias("outcome"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount").cast(MONEY_SQL).alias("amount_total"),
            F.count_distinct("card_id").alias("cards"),
        )
    )


def decline_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A message for every declined transaction of the file that tells why,
    with the amounts or ZIPs that decided it, for support staff to read out."""
    t = Tables(spark, data_dir)
    needed = ["transaction_id", "card_id", "amount", "credit_limit", "customer_zip", "merchant_zip"]
    ledger = authorize(t.transactions, _profile(t), columns=needed).ledger
    values = [F.col(c) for c in ("decline_reason", "transaction_id", "amount", "credit_limit", "customer_zip", "merchant_zip", "pending_balance")]
    message = rules.decline_message(*values)
    return ledger.where(F.col("status") == DECLINED).select("transaction_id", "card_id", message.alias("message"))


#: Decline rules on trial: the share of the limit from which an amount is too
#: large, in percent, and whether the merchant's region counts.
TRIALS = [(percent, location) for percent in (25, 50, 75, 100) for location in (True, False)]


def policy_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stricter and looser decline rules would let through: the transaction
    file authorised afresh under each, before one of them goes live."""
    t = Tables(spark, data_dir)
    policies = [Policy(large_amount_share=(percent, 100), compare_locations=location) for percent, location in TRIALS]
    ledgers = authorize_trials(t.transactions, _profile(t), policies, columns=["card_id", "amount"])
    accepted, declined = F.col("status") == PENDING, F.col("status") == DECLINED
    found = ledgers.groupBy("trial").agg(
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(declined, 1)).alias("declined"),
        F.sum(F.when(accepted, F.col("amount"))).alias("accepted_amount"),
        F.count_distinct(F.when(declined, F.col("card_id"))).alias("declined_cards"),
    )
    # A policy has a row even where no transaction could be judged.
    trials = spark.createDataFrame([(i, *trial) for i, trial in enumerate(TRIALS)], "trial int, large_percent int, location_rule boolean")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return trials.join(found, "trial", "left").select(
        "large_percent", "location_rule", count("accepted"), count("declined"),
        F.coalesce("accepted_amount", F.lit(0)).cast(MONEY_SQL).alias("accepted_amount"), count("declined_cards"),
    )
