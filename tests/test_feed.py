import pytest

from cardledger.plans import feed as q
from cardledger.plans import feed_sql as sql

from .compare import assert_same

NAMES = ["feed_decode", "feed_rejects", "feed_lateness_profile"]
CASES = [(getattr(q, n), getattr(sql, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("fn,oracle", CASES, ids=NAMES)
def test_matches_sql_on_odd_rows(spark, odd, fn, oracle):
    assert_same(fn(spark, odd), odd, oracle)


@pytest.mark.parametrize("fn,oracle", CASES, ids=NAMES)
def test_matches_sql_at_sf001(spark, sf01, fn, oracle):
    assert_same(fn(spark, sf01), sf01, oracle)


def test_decoded_and_rejected_cover_the_feed_once(spark, odd):
    total = spark.read.parquet(f"{odd}/transaction_feed.parquet").count()
    assert q.feed_decode(spark, odd).count() + q.feed_rejects(spark, odd).count() == total
