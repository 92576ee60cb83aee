"""The four ordered decline rules and ZIP proximity, as Column expressions.

Every predicate returns a non-null boolean: a missing input never fails a
rule by itself (rows that cannot be judged are rejected before the rules).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, FAR_LOCATION, LARGE_AMOUNT, NEGATIVE_AMOUNT, OVER_LIMIT, Policy
from .text import printed_money


def _flag(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def negative_amount(amount: Column, transaction_type: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Rule 1: a negative amount whose type is not exactly an exempt type.
    A null or misspelt type is not exempt."""
    exempt = F.coalesce(transaction_type.isin(*policy.exempt_types), F.lit(False))
    return _flag((amount < 0) & ~exempt)


def large_amount(amount: Column, credit_limit: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Rule 2: |amount| is at least the limit's share (half by default);
    exactly half fails, refunds are judged too."""
    part, whole = policy.large_amount_share
    return _flag(F.abs(amount) * whole >= credit_limit * part)


def zip_close(customer_zip: Column, merchant_zip: Column) -> Column:
    """True when both ZIPs have at least five characters and start with the
    same character (the same first-digit region)."""
    return _flag(
        (F.length(customer_zip) >= 5)
        & (F.length(merchant_zip) >= 5)
        & (F.substring(customer_zip, 1, 1) == F.substring(merchant_zip, 1, 1))
    )


def far_location(customer_zip: Column, merchant_zip: Column) -> Column:
    """Rule 3: both ZIPs exist and are not close.  A missing ZIP passes."""
    return customer_zip.isNotNull() & merchant_zip.isNotNull() & ~zip_close(customer_zip, merchant_zip)


def precheck_reason(
    amount: Column,
    transaction_type: Column,
    credit_limit: Column,
    customer_zip: Column,
    merchant_zip: Column,
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """The first failing balance-free rule (1 to 3), else null."""
    reason = F.when(negative_amount(amount, transaction_type, policy), F.lit(NEGATIVE_AMOUNT)).when(
        large_amount(amount, credit_limit, policy), F.lit(LARGE_AMOUNT)
    )
    return reason.when(far_location(customer_zip, merchant_zip), F.lit(FAR_LOCATION)) if policy.compare_locations else reason


def decline_message(
    reason: Column,
    transaction_id: Column,
    amount: Column,
    credit_limit: Column,
    customer_zip: Column,
    merchant_zip: Column,
    balance: Column,
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """Why a transaction was declined, with the values that decided it; null
    for accepted ones.  ``balance`` is the card's running balance, which a
    declined transaction leaves as it was."""
    part, whole = policy.large_amount_share
    share = f"{100 * part / whole:g}"
    limit = printed_money(credit_limit)
    ending = (
        F.when(reason == NEGATIVE_AMOUNT, F.lit("Negative amount for non-refunded/cancelled transaction"))
        .when(reason == LARGE_AMOUNT, F.format_string(f"Amount %s is >= {share}%% of credit limit %s", printed_money(F.abs(amount)), limit))
        .when(reason == FAR_LOCATION, F.format_string("Merchant location %s too far from customer %s", merchant_zip, customer_zip))
        .when(reason == OVER_LIMIT, F.format_string("Pending balance %s exceeds credit limit %s", printed_money(balance + amount), limit))
    )
    return F.concat(F.format_string("Transaction %s declined: ", transaction_id), ending)
