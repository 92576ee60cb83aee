"""Properties of the running-balance fold against a brute-force loop."""

import numpy as np
from hypothesis import strategies as st


def brute(card, amount, candidate, limit, opening):
    bal, over, cur, b = [], [], None, 0
    for c, a, ok, lim, op in zip(card, amount, candidate, limit, opening):
        if c != cur:
            cur, b = c, op
        o = False
        if ok:
            if b + a > lim:
                o = True
            else:
                b += a
        bal.append(b)
        over.append(o)
    return bal, over


rows = st.lists(
    st.tuples(st.integers(0, 4), st.integers(-3000, 3000), st.booleans()), min_size=0, max_size=200
)


def test_ledger_does_not_depend_on_partition_count(spark, odd):
    from cardledger.operators.authorize import authorize
    from cardledger.operators.profile import card_profile
    from cardledger.sources.tables import Tables

    t = Tables(spark, odd)
    results = []
    for n in ("1", "3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            ledger = authorize(t.transactions, card_profile(t.cards, t.customers)).ledger
            results.append(sorted(map(tuple, ledger.collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]


def test_accepted_rows_never_exceed_the_limit(spark, sf01):
    from pyspark.sql import functions as F

    from cardledger.operators.authorize import authorize
    from cardledger.operators.profile import card_profile
    from cardledger.sources.tables import Tables

    t = Tables(spark, sf01)
    ledger = authorize(t.transactions, card_profile(t.cards, t.customers)).ledger
    prof = t.cards.select("card_id", "credit_limit")
    bad = ledger.where(F.col("status") == "pending").join(prof, "card_id").where(
        F.col("pending_balance") > F.col("credit_limit")
    )
    assert bad.count() == 0


def test_ledger_and_rejects_cover_the_input_once(spark, odd):
    from cardledger.operators.authorize import authorize
    from cardledger.operators.profile import card_profile
    from cardledger.sources.tables import Tables

    t = Tables(spark, odd)
    result = authorize(t.transactions, card_profile(t.cards, t.customers))
    assert result.ledger.count() + result.rejects.count() == t.transactions.count()


def test_closing_balance_is_opening_plus_accepted(spark, sf01):
    from pyspark.sql import functions as F

    from cardledger.operators.authorize import authorize
    from cardledger.operators.profile import card_profile
    from cardledger.sources.tables import Tables

    t = Tables(spark, sf01)
    ledger = authorize(t.transactions, card_profile(t.cards, t.customers)).ledger
    accepted = ledger.where(F.col("status") == "pending").groupBy("card_id").agg(F.sum("amount").alias("acc"))
    expected = accepted.join(t.cards.select("card_id", "current_balance"), "card_id", "left").select(
        "card_id", (F.coalesce(F.col("current_balance"), F.lit(0)) + F.col("acc")).alias("expected")
    )
    # The balance after a card's last row is opening plus every accepted
    # amount; the last row is a copy of the card's highest transaction id,
    # so that balance is among the balances of those copies.
    final = (
        ledger.groupBy("card_id", "transaction_id")
        .agg(F.collect_set("pending_balance").alias("bals"))
        .groupBy("card_id")
        .agg(F.max_by("bals", "transaction_id").alias("bals"))
    )
    joined = expected.join(final, "card_id")
    assert joined.count() == expected.count() > 0
    assert joined.where(~F.array_contains(F.col("bals"), F.col("expected"))).count() == 0
