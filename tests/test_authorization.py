import pytest
from pyspark.sql import functions as F

from cardledger.functions import rules
from cardledger.operators.authorize import enrich, reject_reason
from cardledger.operators.profile import card_profile
from cardledger.plans import authorization as q
from cardledger.plans import authorization_sql as sql
from cardledger.sources.tables import Tables

from .compare import assert_same

CASES = [
    (q.customer_zip_codes, sql.CUSTOMER_ZIP_CODES_SQL),
    (q.merchant_zip_codes, sql.MERCHANT_ZIP_CODES_SQL),
    (q.zip_proximity, sql.ZIP_PROXIMITY_SQL),
    (q.rule_negative_amount, sql.RULE_NEGATIVE_AMOUNT_SQL),
    (q.rule_large_amount, sql.RULE_LARGE_AMOUNT_SQL),
    (q.rule_far_location, sql.RULE_FAR_LOCATION_SQL),
    (q.precheck_verdicts, sql.PRECHECK_VERDICTS_SQL),
    (q.transaction_quarantine, sql.TRANSACTION_QUARANTINE_SQL),
    (q.card_profile, sql.CARD_PROFILE_SQL),
    (q.decline_messages, sql.DECLINE_MESSAGES_SQL),
    (q.authorize_transactions, sql.AUTHORIZE_TRANSACTIONS_SQL),
    (q.decline_summary, sql.DECLINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, oracle):
    assert_same(fn(spark, odd), odd, oracle)


@pytest.mark.parametrize("fn,oracle", CASES[-3:], ids=[c[0].__name__ for c in CASES[-3:]])
def test_matches_sql_at_sf001(spark, sf01, fn, oracle):
    assert_same(fn(spark, sf01), sf01, oracle)


def test_decline_messages_word_for_word(spark):
    # Made-up transactions of one card, one for each rule.
    rows = [
        (1, "-12.50", "purchase", None, 100, 20, "T"), (2, "-70.00", "refund", None, 100, 20, "T"),
        (3, "5.00", "purchase", "90210", 100, 20, "T"), (4, "49.99", None, "12345", 100, 60, "T"), (5, "1.00", None, None, 100, 20, "T"),
    ]
    columns = "transaction_id long, amount string, type string, merchant_zip string, credit_limit int, balance int, t string"
    df = spark.createDataFrame(rows, columns).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    home = F.lit("12207")
    reason = F.coalesce(
        rules.precheck_reason(F.col("amount"), F.col("type"), F.col("credit_limit"), home, F.col("merchant_zip")),
        F.when(F.col("balance") + F.col("amount") > F.col("credit_limit"), "over_limit"),
    )
    values = [F.col(c) for c in ("transaction_id", "amount", "credit_limit")]
    got = df.select(rules.decline_message(reason, *values, home, F.col("merchant_zip"), F.col("balance"))).collect()
    assert [r[0] for r in got] == [
        "Transaction 1 declined: Negative amount for non-refunded/cancelled transaction",
        "Transaction 2 declined: Amount 70.0 is >= 50% of credit limit 100.0",
        "Transaction 3 declined: Merchant location 90210 too far from customer 12207",
        "Transaction 4 declined: Pending balance 109.99 exceeds credit limit 100.0",
        None,
    ]


def test_policy_trial_against_a_plain_loop(spark, odd):
    t = Tables(spark, odd)
    columns = ["transaction_id", "card_id", "amount", "transaction_type", "credit_limit", "current_balance", "customer_zip", "merchant_zip"]
    judged = enrich(t.transactions, card_profile(t.cards, t.customers)).where(reject_reason().isNull()).select(columns)
    rows = sorted(map(tuple, judged.collect()), key=lambda r: r[:2])
    for got in q.policy_trial(spark, odd).collect():
        balances, accepted, amount, cards = {}, 0, 0, set()
        for _, card, a, kind, limit, opening, home, shop in rows:
            balance = balances.setdefault(card, opening)
            if (
                (a < 0 and kind not in ("refund", "cancellation"))
                or 100 * abs(a) >= got.large_percent * limit
                or (got.location_rule and home and shop and home[0] != shop[0])
                or balance + a > limit
            ):
                cards.add(card)
            else:
                balances[card] += a
                accepted, amount = accepted + 1, amount + a
        assert tuple(got)[2:] == (accepted, len(rows) - accepted, amount, len(cards))
