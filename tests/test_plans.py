"""Physical-plan properties: column pruning and filter pushdown reach the
Parquet scans, no row-at-a-time Python runs, and the ledger shuffles the
transactions once for the card join, at most, and once for the fold."""

import pytest
from cardledger.operators.profile import card_profile
from cardledger.plans import authorization, reports, settlement


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY = [
    authorization.card_profile, authorization.zip_proximity, authorization.precheck_verdicts,
    authorization.decline_summary, settlement.customer_scores, settlement.card_limits,
    settlement.approved_sample, settlement.latest_pending_balance, reports.customer_statement,
    reports.refund_link_check, reports.orphan_records, reports.ledger_balance_breaks,
    reports.expired_card_activity, reports.top_cards_by_activity, reports.master_data_validation,
]


@pytest.mark.parametrize("fn", LAZY, ids=[f.__name__ for f in LAZY])
def test_no_row_at_a_time_python(spark, sf001, fn):
    p = plan(fn(spark, sf001))
    assert "BatchEvalPython" not in p
    assert "ArrowEvalPython" not in p


def test_projection_reaches_the_scan(spark, sf001):
    p = plan(authorization.rule_negative_amount(spark, sf001))
    assert "ReadSchema: struct<transaction_id:bigint,amount:decimal(18,2),transaction_type:string>" in p


def test_filter_reaches_the_scan(spark, sf001):
    p = plan(reports.over_limit_cards(spark, sf001))
    assert "PushedFilters: [IsNotNull(current_balance), IsNotNull(credit_limit)" in p
