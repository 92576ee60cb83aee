"""Copies of the tables for analysts, who may join them but not learn who is who."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import zip_code
from ..functions.tokens import token


def _region(text: str) -> Column:
    return F.substring(zip_code(F.col(text)), 1, 1)


def anonymised(ledger: DataFrame, cards: DataFrame, customers: DataFrame, secret: bytes) -> dict[str, DataFrame]:
    """``ledger``, ``cards`` and ``customers`` with tokens for all ids and without
    names, card numbers, phone numbers, mail and street addresses; of addresses and
    locations only the ZIP region stays."""
    card, customer = token(F.col("card_id"), "card", secret), token(F.col("customer_id"), "customer", secret)
    people = customers.select("customer_id", customer.alias("customer_token"), _region("address").alias("home_region"), "credit_score", "annual_income")
    # Owners without a customer row have a token, too.
    owners = cards.select("card_id", "customer_id", customer.alias("customer_token")).join(people.select("customer_id", "home_region"), "customer_id", "left")
    rows = ledger.join(owners.drop("customer_id"), "card_id", "left").select(
        token(F.col("transaction_id"), "transaction", secret).alias("transaction_token"),
        token(F.col("related_transaction_id"), "transaction", secret).alias("related_token"),
        card.alias("card_token"),
        "customer_token",
        "home_region",
        _region("location").alias("merchant_region"),
        "merchant_name", "timestamp", "amount", "transaction_type", "status",
    )
    plain_cards = cards.select(
        card.alias("card_token"), customer.alias("customer_token"), "card_type_id", "credit_limit", "current_balance", "issue_date"
    )
    return {"ledger": rows, "cards": plain_cards, "customers": people.drop("customer_id")}
