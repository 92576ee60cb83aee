"""Batch authorisation: the four ordered decline rules with a running
balance per card, turning a transaction table into a ledger.

Plan shape: rows that cannot be judged go first, the card profile joins on
(broadcast when small), rules 1-3 are native expressions, and rule 4 folds
ranges of ``(card_id, order)`` in parallel, so a busy card is no single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import precheck_reason
from ..functions.text import zip_code
from ..policy import DECLINED, DEFAULT_POLICY, OVER_LIMIT, PENDING, Policy
from ..schemas import MONEY_SQL, TRANSACTION_COLUMNS
from .ranged_fold import fold_cards

# Reasons a row cannot be authorised at all, in the order they are checked.
MISSING_CARD_ID = "missing_card_id"
MISSING_AMOUNT = "missing_amount"
CARD_WITHOUT_LIMIT = "card_without_limit"
CARD_WITHOUT_BALANCE = "card_without_balance"


def cents(money):
    """Decimal money as int64 cents."""
    return (money * F.lit(100)).cast("long")


def money_from_cents(c):
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY_SQL)


def enrich(transactions: DataFrame, profile: DataFrame) -> DataFrame:
    """Attach the card profile to each transaction (left join by card):
    ``card_found``, ``credit_limit``, ``current_balance``, ``customer_zip``
    and ``merchant_zip``.  Unknown cards get limit 0 and balance 0; a known
    card keeps its nulls so they can be rejected."""
    prof = profile.select(
        "card_id",
        F.lit(True).alias("card_found"),
        F.col("credit_limit").alias("_limit"),
        F.col("current_balance").alias("_balance"),
        "customer_zip",
    )
    joined = transactions.join(prof, "card_id", "left")
    found = F.coalesce(F.col("card_found"), F.lit(False))
    return joined.select(
        *[F.col(c) for c in transactions.columns],
        found.alias("card_found"),
        F.when(found, F.col("_limit")).otherwise(F.lit(0).cast(MONEY_SQL)).alias("credit_limit"),
        F.when(found, F.col("_balance")).otherwise(F.lit(0).cast(MONEY_SQL)).alias("current_balance"),
        F.col("customer_zip"),
        zip_code(F.col("location")).alias("merchant_zip"),
    )


def reject_reason() -> F.Column:
    """Why an enriched row cannot be authorised, else null."""
    return (
        F.when(F.col("card_id").isNull(), F.lit(MISSING_CARD_ID))
        .when(F.col("amount").isNull(), F.lit(MISSING_AMOUNT))
        .when(F.col("card_found") & F.col("credit_limit").isNull(), F.lit(CARD_WITHOUT_LIMIT))
        .when(F.col("card_found") & F.col("current_balance").isNull(), F.lit(CARD_WITHOUT_BALANCE))
    )


def with_precheck(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return df.withColumn(
        "precheck_reason",
        precheck_reason(
            F.col("amount"),
            F.col("transaction_type"),
            F.col("credit_limit"),
            F.col("customer_zip"),
            F.col("merchant_zip"),
            policy,
        ),
    )


def fold_input(prepared: DataFrame, order_col: str, passthrough: list[str]) -> DataFrame:
    """What the fold of rule 4 needs of rows that carry ``card_id, amount,
    credit_limit, current_balance, precheck_reason``."""
    return prepared.select(
        *[F.col(c) for c in passthrough],
        F.col("precheck_reason"),
        cents(F.col("amount")).alias("amount_cents"),
        F.col("precheck_reason").isNull().alias("candidate"),
        cents(F.col("credit_limit")).alias("limit_cents"),
        cents(F.col("current_balance")).alias("opening_cents"),
        F.col(order_col).alias("_order"),
    )


def running_authorization(prepared: DataFrame, order_col: str, passthrough: list[str]) -> DataFrame:
    """Rule 4: adds ``status``, ``decline_reason`` and ``pending_balance`` and
    keeps the ``passthrough`` columns."""
    folded = fold_cards(fold_input(prepared, order_col, passthrough))
    declined = F.col("precheck_reason").isNotNull() | F.col("over_limit")
    return folded.select(
        *[F.col(c) for c in passthrough],
        F.when(declined, F.lit(DECLINED)).otherwise(F.lit(PENDING)).alias("status"),
        F.coalesce(F.col("precheck_reason"), F.when(F.col("over_limit"), F.lit(OVER_LIMIT))).alias("decline_reason"),
        money_from_cents(F.col("balance_cents")).alias("pending_balance"),
    )


@dataclass
class Authorization:
    """Result of batch authorisation: ``ledger`` has one row per judged
    input row (by default its eight columns, then ``status``, ``decline_reason`` and
    ``pending_balance``); ``rejects`` has ``transaction_id, card_id,
    reason`` for rows that could not be judged."""

    ledger: DataFrame
    rejects: DataFrame


def authorize(
    transactions: DataFrame,
    profile: DataFrame,
    order_col: str = "transaction_id",
    policy: Policy = DEFAULT_POLICY,
    columns: list[str] = TRANSACTION_COLUMNS,
) -> Authorization:
    """Authorise ``transactions`` against ``profile`` (see ``card_profile``),
    per card in ascending ``order_col``.  Exact repeats are judged one after
    another, so a repeated transaction is charged again.  The fold runs at
    once and is written to the shared folder, from where the ledger reads; it
    carries only ``columns``, those of the transactions or of ``enrich`` that
    the ledger is to have."""
    complete = F.col("card_id").isNotNull() & F.col("amount").isNotNull()
    # Rows without a card id would all meet in one task of the join.
    enriched = enrich(transactions.where(complete), profile)
    ledger = running_authorization(with_precheck(enriched.where(reject_reason().isNull()), policy), order_col, columns)
    missing = F.when(F.col("card_id").isNull(), F.lit(MISSING_CARD_ID)).otherwise(F.lit(MISSING_AMOUNT))
    rejects = transactions.where(~complete).select("transaction_id", "card_id", missing.alias("reason"))
    unjudged = enriched.select("transaction_id", "card_id", reject_reason().alias("reason")).where("reason IS NOT NULL")
    return Authorization(ledger=ledger, rejects=rejects.unionByName(unjudged))


def authorize_trials(
    transactions: DataFrame, profile: DataFrame, policies: list[Policy], order_col: str = "transaction_id", columns: list[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """The ledgers that ``authorize`` makes under each of ``policies`` (31 at most),
    one below the other: ``trial`` (the policy's place in the list), ``columns``,
    ``status`` and ``pending_balance``.  Rows are joined, sorted and shuffled once
    for all policies."""
    complete = F.col("card_id").isNotNull() & F.col("amount").isNotNull()
    enriched = enrich(transactions.where(complete), profile).where(reject_reason().isNull())
    facts = [F.col(c) for c in ("amount", "transaction_type", "credit_limit", "customer_zip", "merchant_zip")]
    passes = [F.when(precheck_reason(*facts, policy).isNull(), 1 << i).otherwise(0) for i, policy in enumerate(policies)]
    rows = enriched.select(
        *columns,
        cents(F.col("amount")).alias("amount_cents"),
        reduce(Column.bitwiseOR, passes).alias("passes"),
        cents(F.col("credit_limit")).alias("limit_cents"),
        cents(F.col("current_balance")).alias("opening_cents"),
        F.col(order_col).alias("_order"),
    )
    declined = ~F.col("candidate") | F.col("over_limit")
    return fold_cards(rows, len(policies)).select(
        "trial", *columns, F.when(declined, F.lit(DECLINED)).otherwise(F.lit(PENDING)).alias("status"), money_from_cents(F.col("balance_cents")).alias("pending_balance")
    )
