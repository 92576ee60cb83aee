"""Folding ranges of rows in parallel gives exactly the sequential ledger."""

import glob
import random
from decimal import Decimal as D

import pytest

from cardledger.operators.authorize import authorize, authorize_trials
from cardledger.operators.profile import card_profile
from cardledger.policy import DEFAULT_POLICY, Policy
from cardledger.schemas import CARDS, CUSTOMERS, TRANSACTIONS
from cardledger.sources.tables import Tables, shared_dir


@pytest.fixture
def ranges(spark):
    """Sets how many ranges the rows are folded in."""
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = {name: spark.conf.get(name) for name in names}

    def use(count):
        spark.conf.set(names[0], str(count))
        spark.conf.set(names[1], "false")

    yield use
    for name, value in before.items():
        spark.conf.set(name, value)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ranges_match_one_task(spark, sf01, ranges):
    t = Tables(spark, sf01)
    found = []
    for count in (1, 40):
        ranges(count)
        found.append(rows(authorize(t.transactions, card_profile(t.cards, t.customers)).ledger))
    assert found[0] == found[1]


@pytest.mark.parametrize("count", [1, 3, 24])
def test_card_that_keeps_touching_its_limit(spark, ranges, count):
    # Made-up card: a small limit, a long run of purchases and refunds and
    # exact repeats, so that most ranges touch the limit.
    rng = random.Random(3)
    customers = spark.createDataFrame([(1, "A", None, "1 Elm St, Troy, NY 12180", None, 700, None)], CUSTOMERS)
    cards = spark.createDataFrame(
        [(7, 1, 1, "0000-0000-0000-0007", "01/30", D("1000.00"), D("950.00"), None),
         (8, 1, 1, "0000-0000-0000-0008", "01/30", D("900000.00"), D("0.00"), None)],
        CARDS,
    )
    tx = []
    for i in range(1, 2401):
        card = 7 if i % 3 else 8
        amount = D(rng.choice([rng.randint(1, 45000), -rng.randint(1, 30000)])) / 100
        kind = "purchase" if amount > 0 else "refund"
        tx.append((i, card, "M", "2026-03-01 00:00:00", amount, "NY 12180", kind, None))
        if i % 97 == 0:
            tx.append((i, card, "M", "2026-03-01 00:00:00", amount, "NY 12180", kind, None))
    df = spark.createDataFrame(tx, TRANSACTIONS)
    balance, expected = {7: D("950.00"), 8: D("0.00")}, []
    for number, card, _, _, amount, *_ in tx:
        limit = D("1000.00") if card == 7 else D("900000.00")
        # A single purchase may also be too large for the card by itself.
        reason = "large_amount" if amount > limit * D("0.5") else None
        if not reason and balance[card] + amount > limit:
            reason = "over_limit"
        if not reason:
            balance[card] += amount
        expected.append((number, reason, balance[card]))
    ranges(count)
    ledger = authorize(df, card_profile(cards, customers)).ledger
    got = rows(ledger.select("transaction_id", "decline_reason", "pending_balance"))
    assert got == sorted(expected, key=str)
    assert sum(1 for r in got if r[1] == "over_limit") > 100


@pytest.mark.parametrize("count", [1, 7])
def test_trials_share_one_fold(spark, odd, ranges, count):
    ranges(count)
    t = Tables(spark, odd)
    profile, folds = card_profile(t.cards, t.customers), lambda: len(glob.glob(f"{shared_dir(spark)}/cardledger/folded-*"))
    policies = [DEFAULT_POLICY, Policy(large_amount_share=(100, 100), compare_locations=False), Policy(large_amount_share=(25, 100))]
    before = folds()
    found = authorize_trials(t.transactions, profile, policies)
    assert folds() == before + 1
    for i, policy in enumerate(policies):
        assert rows(found.where(found.trial == i).drop("trial")) == rows(authorize(t.transactions, profile, policy=policy).ledger.drop("decline_reason"))


def test_trials_of_a_single_card_start_afresh(spark, ranges):
    # Made-up card whose rows fill every range, under policies that end apart.
    ranges(5)
    customers = spark.createDataFrame([(1, "A", None, "1 Elm St, Troy, NY 12180", None, 700, None)], CUSTOMERS)
    cards = spark.createDataFrame([(7, 1, 1, "0000-0000-0000-0007", "01/30", D("1000.00"), D("10.00"), None)], CARDS)
    rng = random.Random(5)
    listed = [(i, 7, "Shop", None, D(rng.randint(-40_000, 60_000)) / 100, "Troy, NY 12180", "refund", None) for i in range(300)]
    columns = [f.name for f in TRANSACTIONS.fields]
    values = ["transaction_id", "card_id", "merchant_name", "timestamp", "amount", "location", "transaction_type", "related_transaction_id"]
    made = spark.createDataFrame([tuple(dict(zip(values, row)).get(c) for c in columns) for row in listed], TRANSACTIONS)
    profile = card_profile(cards, customers)
    policies = [Policy(large_amount_share=(percent, 100)) for percent in (25, 50, 100)]
    found = authorize_trials(made, profile, policies)
    for i, policy in enumerate(policies):
        assert rows(found.where(found.trial == i).drop("trial")) == rows(authorize(made, profile, policy=policy).ledger.drop("decline_reason"))
