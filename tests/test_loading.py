import glob
import hmac
import json
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardledger.operators.extract import anonymised
from cardledger.operators.profile import customer_zips
from cardledger.plans import loading as q
from cardledger.plans import loading_sql as sql

from cardledger.schemas import CARDS, CUSTOMERS
from cardledger.sources.ranged import read_ranges, update_ranges, write_ranges
from cardledger.sources.snapshots import read_committed
from cardledger.sources.tables import Tables

from .compare import assert_same

NAMES = [
    "blank_fields_to_null", "card_updates_typed", "customer_updates_typed", "csv_round_trip",
    "ledger_export", "load_master_data", "update_cards", "update_customers", "serving_job",
    "skipped_export_rows", "serving_change_log", "merchant_master",
]
CASES = [(getattr(q, n), getattr(sql, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("fn,oracle", CASES, ids=NAMES)
def test_matches_sql_on_odd_rows(spark, odd, fn, oracle):
    assert_same(fn(spark, odd), odd, oracle)


@pytest.mark.parametrize("fn,oracle", CASES, ids=NAMES)
def test_matches_sql_at_sf001(spark, sf01, fn, oracle):
    assert_same(fn(spark, sf01), sf01, oracle)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up customers whose text exercises quoting, blanks and line breaks.
    rows = [
        (1, 'Ann "Annie" O\'Neil, Jr.', " 518-555-0101 ", "12 Oak St,\nAlbany, NY 12207", "", 700, None),
        (2, None, "", "  ", "X@EXAMPLE.COM", None, None),
        (3, "Zoë Café", "(518) 555-0102", "1 Elm St, Troy, NY １２１８０", "z@example.org", 650, None),
    ]
    from decimal import Decimal

    from cardledger.schemas import CUSTOMERS
    from cardledger.sources.files import read_csv, write_csv

    rows = [r[:6] + (Decimal("48700.50"),) for r in rows]
    df = spark.createDataFrame(rows, CUSTOMERS)
    path = str(tmp_path / "customers")
    write_csv(df, path)
    back = read_csv(spark, path, CUSTOMERS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_published_messages_parse_back_to_the_rows(spark, odd):
    msgs = q.publish_transactions(spark, odd)
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    got = sorted(
        (json.dumps(json.loads(r.msg_value), sort_keys=True), r.msg_key, r.seq) for r in msgs.collect()
    )
    want = []
    for r in tx.collect():
        d = {k: (None if v is None else str(v)) for k, v in r.asDict().items()}
        want.append((json.dumps(d, sort_keys=True), None if r.card_id is None else str(r.card_id), r.transaction_id))
    assert got == sorted(want)
    assert msgs.where(F.col("msg_key").isNull()).count() == tx.where(F.col("card_id").isNull()).count()


def test_exports_with_bad_ids_and_their_undoing(spark, tmp_path):
    # Made-up masters and exports: every way in which a row can be left out.
    cards = [(i, 1, 1, f"n{i}", "01/30", D("1000.00"), D(f"{i}.50") if i else None, None) for i in range(5)]
    card_updates = [
        (" 012", "x", "5"), ("1", "2000.0", "7.005"), ("01", "2000.0", "7.005"), ("2", "nan", "1"), ("3", None, None), ("3", None, None), ("0", "1000.00", "0"),
        ("x9", "1", "1"), (" x9 ", "1", "1"), ("99999999999999999999", "1", "1"), ("4", "1e30", "1"),
    ]
    customer_updates = [("1", "x"), ("2", " 700 "), ("7", "1"), ("3", None), ("4", "650")]
    customers = [(i, "A", None, None, None, 650, None) for i in range(1, 5)]
    text = lambda names: ", ".join(f"{n} string" for n in names)
    tables = {
        "cards": spark.createDataFrame(cards, CARDS),
        "customers": spark.createDataFrame(customers, CUSTOMERS),
        "card_updates": spark.createDataFrame(
            [(i, "1", "1", "n", "e", limit, balance, "d") for i, limit, balance in card_updates], text(CARDS.names)
        ),
        "customer_updates": spark.createDataFrame([(i, "A", "", "", "", s, "") for i, s in customer_updates], text(CUSTOMERS.names)),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(map(tuple, q.serving_job(spark, str(tmp_path)).collect())) == [("cards", 5, 3), ("customers", 4, 1)]
    t, base = Tables(spark, str(tmp_path)), str(tmp_path / "versions")
    q.serve_exports(spark, t, base)
    skipped = sorted(map(tuple, read_committed(spark, base, "skipped_rows").collect()))
    assert skipped == sorted([
        ("cards", " 012", "unknown_id"), ("cards", "2", "bad_value"), ("cards", "x9", "bad_id"), ("cards", " x9 ", "bad_id"),
        ("cards", "99999999999999999999", "bad_id"), ("cards", "4", "bad_value"), ("customers", "1", "bad_value"), ("customers", "7", "unknown_id"),
    ])
    changes = {(r.table_name, r.id, r.column_name): (r.old_value, r.new_value) for r in read_committed(spark, base, "change_log").collect()}
    assert changes == {
        ("cards", 0, "current_balance"): (None, "0.00"),
        ("cards", 1, "credit_limit"): ("1000.00", "2000.00"), ("cards", 1, "current_balance"): ("1.50", "7.01"),
        ("cards", 3, "credit_limit"): ("1000.00", None), ("cards", 3, "current_balance"): ("3.50", None),
        ("customers", 2, "credit_score"): ("650", "700"), ("customers", 3, "credit_score"): ("650", None),
    }
    q.undo_serving(spark, base)
    for name in ("cards", "customers"):
        assert sorted(map(str, read_committed(spark, base, name).collect())) == sorted(map(str, tables[name].collect()))


def test_small_export_leaves_other_ranges_alone(spark, tmp_path):
    # Made-up cards in ranges of ten keys.
    path = str(tmp_path / "cards")
    cards = spark.range(-5, 95).selectExpr("id AS card_id", "CAST(id AS decimal(18,2)) AS current_balance", "'n' AS card_number")
    write_ranges(cards, path, "card_id", width=10)
    before = set(glob.glob(f"{path}/*/*.parquet"))
    updates = spark.createDataFrame([(7, D("70.00")), (12, None), (500, D("1.00"))], "card_id long, current_balance decimal(18,2)")
    for _ in range(2):
        assert update_ranges(spark, path, updates, "card_id", ["current_balance"], width=10) == [0, 1]
    changed = before - set(glob.glob(f"{path}/*/*.parquet"))
    assert {f.split("key_range=")[1].split("/")[0] for f in changed} == {"0", "1"}
    want = {r.card_id: r.current_balance for r in cards.collect()} | {7: D("70.00"), 12: None}
    assert {r.card_id: r.current_balance for r in read_ranges(spark, path).collect()} == want
    assert update_ranges(spark, path, updates.where("card_id = 500"), "card_id", ["current_balance"], width=10) == []


def test_analysts_get_joinable_tables_without_identities(spark, odd):
    t, secret = Tables(spark, odd), b"made-up secret of the test"
    tables = {name: df.toPandas() for name, df in anonymised(t.ledger, t.cards, t.customers, secret).items()}
    mac = lambda kind, i: None if i is None else hmac.new(secret, f"{kind}:{i}".encode(), "sha256").hexdigest()
    owner = {r.card_id: r.customer_id for r in t.cards.collect()}
    want = Counter(
        (mac("transaction", r.transaction_id), mac("transaction", r.related_transaction_id), mac("card", r.card_id),
         mac("customer", owner.get(r.card_id)), r.merchant_name, r.amount)
        for r in t.ledger.collect()
    )
    names = ["transaction_token", "related_token", "card_token", "customer_token", "merchant_name", "amount"]
    ledger = tables["ledger"].astype(object).where(tables["ledger"].notna(), None)
    assert Counter(ledger[names].itertuples(index=False, name=None)) == want
    assert set(tables["cards"]["card_token"]) == {mac("card", i) for i in owner}
    hidden = {"name", "phone_number", "address", "email", "card_number", "card_id", "customer_id", "transaction_id", "location"}
    assert not hidden & {c for df in tables.values() for c in df.columns}
    regions = {r.customer_id: r.zip and r.zip[0] for r in customer_zips(t.customers).collect()}
    people = tables["customers"].astype(object).where(tables["customers"].notna(), None)
    assert dict(zip(people["customer_token"], people["home_region"])) == {mac("customer", i): z for i, z in regions.items()}
