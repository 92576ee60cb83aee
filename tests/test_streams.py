import json
import os

import pytest
from cardledger.plans import streams as q
from cardledger.plans import streams_sql as sql

from .compare import assert_same

NAMES = [
    "stream_enrich", "authorization_stream", "stream_balance_sync", "stream_hourly_volume",
    "stream_merchant_totals", "stream_rejects_by_reason", "feed_dedup", "card_velocity_alerts", "replay_rejects",
]
CASES = [(getattr(q, n), getattr(sql, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("fn,oracle", CASES, ids=NAMES)
def test_matches_sql_on_odd_rows(spark, odd, fn, oracle):
    assert_same(fn(spark, odd), odd, oracle)


@pytest.mark.parametrize("fn,oracle", CASES, ids=NAMES)
def test_matches_sql_at_sf0001(spark, sf001, fn, oracle):
    assert_same(fn(spark, sf001), sf001, oracle)
