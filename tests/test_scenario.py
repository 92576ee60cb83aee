"""A hand-worked scenario: every threshold, tie and quirk of authorisation
and settlement, with expected values worked out from the rules.

The customers, cards and transactions are made up for the test."""

from decimal import Decimal as D

import pytest

from cardledger.operators.authorize import authorize
from cardledger.operators.profile import card_profile
from cardledger.operators.settle import settle, settle_customers
from cardledger.schemas import CARDS, CUSTOMERS, TRANSACTIONS

CUSTOMER_ROWS = [
    (1, "A", None, "12 Oak St, Albany, NY 12207", None, 700, None),
    (2, "B", None, "General Delivery", None, 650, None),
    (3, "C", None, "98765 Oak St, Albany, NY 12207", None, 840, None),
    (4, "D", None, "1 Elm St, Troy, NY 12180", None, 600, None),
]
CARD_ROWS = [
    (10, 1, 1, "0000-0000-0000-0010", "01/30", D("1000"), D("400"), None),
    (11, 1, 1, "0000-0000-0000-0011", "01/30", D("3000"), D("0"), None),
    (20, 2, 1, "0000-0000-0000-0020", "01/30", D("1000"), D("1200"), None),
    (30, 3, 1, "0000-0000-0000-0030", "01/30", D("5000"), D("0"), None),
]
# seq, card, amount, type, location, expected outcome, expected balance
SCENARIO = [
    (1, 10, "499.75", "purchase", "NY 10001", "pending", "899.75"),
    (2, 10, "200.00", "purchase", "NY 10001", "over_limit", "899.75"),
    (3, 10, "100.25", "purchase", "NY 19999", "pending", "1000.00"),
    (4, 10, "-50.00", "purchase", "NY 10001", "negative_amount", "1000.00"),
    (5, 10, "-500.00", "refund", "NY 10001", "large_amount", "1000.00"),
    (6, 10, "-100.00", "refund", "CA 94105", "far_location", "1000.00"),
    (7, 10, "-100.00", "cancellation", "Online", "pending", "900.00"),
    (8, 10, "-600.00", "Refund", "CA 94105", "negative_amount", "900.00"),
    (9, 10, "25.00", "refund", "NY 10001", "pending", "925.00"),
    (10, 20, "-100.00", "refund", "CA 94105", "over_limit", "1200.00"),
    (11, 20, "-300.00", "refund", "CA 94105", "pending", "900.00"),
    (12, 30, "10.00", "purchase", "NY 10001", "far_location", "0.00"),
    (13, 30, "10.00", "purchase", "CA 94105", "pending", "10.00"),
    (14, 99, "0.00", "purchase", "NY 10001", "large_amount", "0.00"),
    (15, 30, "-5.00", None, "CA 94105", "negative_amount", "10.00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS)
    cards = spark.createDataFrame(CARD_ROWS, CARDS)
    tx = spark.createDataFrame(
        [(s, c, "M", "2026-03-01 00:00:00", D(a), loc, typ, None) for s, c, a, typ, loc, _, _ in SCENARIO],
        TRANSACTIONS,
    )
    return customers, cards, tx


def test_every_rule_threshold_and_tie(spark, tables):
    customers, cards, tx = tables
    ledger = authorize(tx, card_profile(cards, customers)).ledger.collect()
    got = {r.transaction_id: (r.status, r.decline_reason, r.pending_balance) for r in ledger}
    for seq, _, _, _, _, outcome, balance in SCENARIO:
        status = "pending" if outcome == "pending" else "declined"
        reason = None if outcome == "pending" else outcome
        assert got[seq] == (status, reason, D(balance)), seq


@pytest.mark.parametrize(
    "double_post,balances,limits,scores",
    [
        (False, ["925", "0", "900", "10"], ["1000", "3000", "800", "5000"], [705, 625, 855, 600]),
        (True, ["1450", "0", "600", "20"], ["1000", "2800", "900", "5000"], [695, 635, 855, 600]),
    ],
)
def test_settlement_posted_once_and_twice(spark, tables, double_post, balances, limits, scores):
    customers, cards, tx = tables
    ledger = authorize(tx, card_profile(cards, customers)).ledger
    live = None
    if double_post:
        from cardledger.operators import settle as st

        net = st.card_net_amounts(st.approve_pending(ledger))
        live = st.settled_cards(cards, st.settlement_balances(net, cards))
    s = settle(ledger, cards, customers, live_cards=live)
    final = {r.card_id: (r.current_balance, r.credit_limit) for r in s.cards_final.collect()}
    assert [final[c][0] for c in (10, 11, 20, 30)] == [D(b) for b in balances]
    assert [final[c][1] for c in (10, 11, 20, 30)] == [D(v) for v in limits]
    new_scores = {r.customer_id: r.credit_score for r in settle_customers(customers, s.scores).collect()}
    assert [new_scores[c] for c in (1, 2, 3, 4)] == scores
