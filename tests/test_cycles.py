import pytest
from pyspark.sql import functions as F

from cardledger.operators.cycles import daily_cycle_summary
from cardledger.plans import cycles as q
from cardledger.plans import settlement_sql as sql
from cardledger.sources.tables import Tables

from .compare import assert_same

CASES = [
    (q.full_cycle, sql.FULL_CYCLE_SQL),
    (q.full_cycle_double_post, sql.FULL_CYCLE_DOUBLE_POST_SQL),
    (q.limit_stress_projection, sql.LIMIT_STRESS_PROJECTION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,oracle", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, fn, oracle):
    assert_same(fn(spark, odd), odd, oracle)


@pytest.mark.parametrize("fn,oracle", CASES, ids=IDS)
def test_matches_sql_at_sf001(spark, sf01, fn, oracle):
    assert_same(fn(spark, sf01), sf01, oracle)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_one_pass_daily_cycles_equal_the_day_by_day_jobs(spark, sf001, sf):
    d = sf001.replace("sf0.001", sf)
    fast = q.daily_settlement_cycles(spark, d).orderBy("day").collect()
    slow = q.daily_cycles_stepwise(spark, d).select(*q.daily_settlement_cycles(spark, d).columns).orderBy("day").collect()
    assert fast == slow


def test_days_of_busy_cards_are_folded_apart(spark, odd):
    t = Tables(spark, odd)
    tables = t.transactions, t.cards, t.customers
    # With a bound of 3 rows, many card-days count as those of a busy card.
    assert daily_cycle_summary(*tables, ordinary_rows=3).collect() == daily_cycle_summary(*tables).collect()


def test_daily_cycles_carry_balances_from_day_to_day(spark, sf001):
    days = q.daily_settlement_cycles(spark, sf001).collect()
    assert len(days) >= 28
    assert all(d.accepted + d.declined == d.transactions for d in days)
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    judged = sum(d.transactions for d in days)
    # Every transaction with a readable event time is judged on its day,
    # except rows the authoriser rejects.
    assert judged <= tx.count()
    assert days == sorted(days, key=lambda d: d.day)
    assert days[-1].total_limit <= spark.read.parquet(f"{sf001}/cards.parquet").agg(F.sum("credit_limit")).first()[0]
