import pytest

from cardledger.plans import reports as q
from cardledger.plans import reports_sql as sql

from .compare import assert_same, duck

NAMES = [
    "merchant_decline_rates", "card_activity_summary", "customer_statement", "duplicate_transactions",
    "refund_link_check", "orphan_records", "card_type_compliance", "card_type_portfolio",
    "daily_authorization_volume", "over_limit_cards", "ledger_balance_breaks", "expired_card_activity",
    "top_merchants_by_spend", "top_cards_by_activity", "customers_without_zip", "transaction_type_profile",
    "pending_exposure", "master_data_validation", "average_daily_balances", "card_billing",
    "rapid_location_changes",
]
CASES = [(getattr(q, n), getattr(sql, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("fn,oracle", CASES, ids=NAMES)
def test_matches_sql_on_odd_rows(spark, odd, fn, oracle):
    assert_same(fn(spark, odd), odd, oracle)


@pytest.mark.parametrize("fn,oracle", CASES, ids=NAMES)
def test_matches_sql_at_sf001(spark, sf01, fn, oracle):
    assert_same(fn(spark, sf01), sf01, oracle)


def test_refund_of_a_later_transaction(spark, tmp_path):
    # Made-up refunds: of a later purchase, of itself, and a right one.
    rows = [(1, 7, "10.00", "purchase", None), (2, 7, "-5.00", "refund", 4), (3, 7, "-5.00", "refund", 3), (4, 7, "10.00", "purchase", None), (5, 7, "-10.00", "cancellation", 4)]
    df = spark.createDataFrame(rows, "transaction_id long, card_id long, amount string, transaction_type string, related_transaction_id long")
    full = df.selectExpr(
        "transaction_id", "card_id", "'M' AS merchant_name", "'' AS timestamp", "CAST(amount AS decimal(18,2)) AS amount",
        "'' AS location", "transaction_type", "related_transaction_id",
    )
    full.toPandas().to_parquet(tmp_path / "transactions.parquet")
    got = sorted(tuple(r) for r in q.refund_link_check(spark, str(tmp_path)).collect())
    assert got == [(2, 4, "not_earlier"), (3, 3, "not_earlier")]
    assert len(duck(str(tmp_path), sql.REFUND_LINK_CHECK_SQL)) == 2
