"""The per-card lookup the authoriser needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import zip_code


def customer_zips(customers: DataFrame) -> DataFrame:
    """``customer_id, zip``: each customer's home ZIP from the address."""
    return customers.select("customer_id", zip_code(F.col("address")).alias("zip"))


def card_profile(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per card: ``card_id, customer_id, credit_limit,
    current_balance, customer_found, customer_zip``.

    The ZIP is extracted on the customer side (once per customer, not once
    per transaction) and joined to cards by ``customer_id``; Catalyst picks
    a broadcast or sort-merge join from the sizes.
    """
    zips = customer_zips(customers).select(
        "customer_id", F.lit(True).alias("customer_found"), F.col("zip").alias("customer_zip")
    )
    return (
        cards.select("card_id", "customer_id", "credit_limit", "current_balance")
        .join(zips, "customer_id", "left")
        .select(
            "card_id",
            "customer_id",
            "credit_limit",
            "current_balance",
            F.coalesce("customer_found", F.lit(False)).alias("customer_found"),
            "customer_zip",
        )
    )
