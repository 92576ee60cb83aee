"""Typing of the text exports and blank handling of master rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import blank_to_null, integer_text, iso_date, money_text, not_a_number


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Every string value that is exactly ``''`` becomes null; blanks-only
    text, ``'0'`` and all non-string columns are left as they are."""
    return df.select(
        *[
            blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def typed_card_updates(updates: DataFrame) -> DataFrame:
    """The text card export typed: ids and type as integers, money rounded
    to cents half away from zero, ``issue_date`` as a date; ``bad_value``
    flags money text that is not a finite number.  Exact repeats once."""
    u = updates.distinct()
    limit = money_text(F.col("credit_limit"))
    balance = money_text(F.col("current_balance"))
    return u.select(
        integer_text(F.col("card_id")).alias("card_id"),
        integer_text(F.col("customer_id")).alias("customer_id"),
        integer_text(F.col("card_type_id"), "int").alias("card_type_id"),
        "card_number",
        "expiration_date",
        limit.alias("credit_limit"),
        balance.alias("current_balance"),
        iso_date(F.col("issue_date")).alias("issue_date"),
        (not_a_number(F.col("credit_limit"), limit) | not_a_number(F.col("current_balance"), balance)).alias(
            "bad_value"
        ),
    )


def typed_customer_updates(updates: DataFrame) -> DataFrame:
    """The text customer export typed: score as an integer, income rounded
    to cents; ``bad_value`` flags values that are not numbers."""
    u = updates.distinct()
    score = integer_text(F.col("credit_score"), "int")
    income = money_text(F.col("annual_income"))
    return u.select(
        integer_text(F.col("customer_id")).alias("customer_id"),
        "name",
        "phone_number",
        "address",
        "email",
        score.alias("credit_score"),
        income.alias("annual_income"),
        (not_a_number(F.col("credit_score"), score) | not_a_number(F.col("annual_income"), income)).alias(
            "bad_value"
        ),
    )


def card_balance_updates(typed: DataFrame) -> DataFrame:
    """Applicable card updates: a parsed key and no bad money value."""
    return typed.where(F.col("card_id").isNotNull() & ~F.col("bad_value")).select(
        "card_id", "current_balance", "credit_limit"
    )


def customer_score_updates(typed_or_text: DataFrame) -> DataFrame:
    """Applicable score updates: a parsed key and an integer (or null) score.
    The income is not applied, so only the score decides whether a row is
    usable."""
    return typed_or_text.where(
        F.col("customer_id").isNotNull() & ~not_a_number(F.col("_score_text"), F.col("credit_score"))
    ).select("customer_id", "credit_score")
