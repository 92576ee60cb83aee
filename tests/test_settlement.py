import pytest

from cardledger.plans import settlement as q
from cardledger.plans import settlement_sql as sql

from .compare import assert_same

CASES = [
    (q.approve_pending, sql.APPROVED_LEDGER_SQL),
    (q.card_net_amounts, sql.CARD_NET_AMOUNTS_SQL),
    (q.settlement_balances, sql.SETTLEMENT_BALANCES_SQL),
    (q.cards_settled, sql.CARDS_SETTLED_SQL),
    (q.customer_exposure, sql.CUSTOMER_EXPOSURE_SQL),
    (q.customer_scores, sql.CUSTOMER_SCORES_SQL),
    (q.card_limits, sql.CARD_LIMITS_SQL),
    (q.settlement_job, sql.SETTLEMENT_JOB_SQL),
    (q.credit_usage, sql.CREDIT_USAGE_SQL),
    (q.score_adjustment, sql.SCORE_ADJUSTMENT_SQL),
    (q.limit_adjustment, sql.LIMIT_ADJUSTMENT_SQL),
    (q.approved_report, sql.APPROVED_REPORT_SQL),
    (q.approved_sample, sql.APPROVED_SAMPLE_SQL),
    (q.latest_pending_balance, sql.LATEST_PENDING_BALANCE_SQL),
    (q.score_change_distribution, sql.SCORE_CHANGE_DISTRIBUTION_SQL),
    (q.limit_cut_summary, sql.LIMIT_CUT_SUMMARY_SQL),
    (q.settlement_reconciliation, sql.SETTLEMENT_RECONCILIATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,oracle", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, fn, oracle):
    assert_same(fn(spark, odd), odd, oracle)


@pytest.mark.parametrize("fn,oracle", CASES, ids=IDS)
def test_matches_sql_at_sf001(spark, sf01, fn, oracle):
    assert_same(fn(spark, sf01), sf01, oracle)
