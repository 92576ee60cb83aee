"""Loading, exporting and serving: master tables, CSV files, keyed
updates from the exports, and publishing to the transactions topic."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import integer_text, money_text, not_a_number
from ..operators import exports as ex
from ..operators.extract import anonymised
from ..operators.merchants import merchant_key, merchants
from ..operators.settle import approve_pending
from ..operators.updates import apply_updates, match_counts, skipped_rows, undo_changes, value_changes
from ..schemas import CUSTOMERS, LEDGER, LEDGER_COLUMNS
from ..sources.files import read_csv, write_csv
from ..sources.snapshots import commit_tables, read_committed
from ..sources.tables import Tables, run_dir
from ..sources.topic import publish, transaction_messages

MASTER_TABLES = ("customers", "cards", "credit_card_types")


def blank_fields_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table with empty text fields made null."""
    return ex.blanks_to_null(Tables(spark, data_dir).customers)


def card_updates_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text card export with typed ids, money and dates."""
    return ex.typed_card_updates(Tables(spark, data_dir).card_updates)


def customer_updates_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text customer export with typed score and income."""
    return ex.typed_customer_updates(Tables(spark, data_dir).customer_updates)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer table as header CSV, read it back typed."""
    path = os.path.join(run_dir(spark, "customers-csv"), "customers")
    write_csv(Tables(spark, data_dir).customers, path)
    return read_csv(spark, path, CUSTOMERS)


def export_ledger(ledger: DataFrame, path: str) -> None:
    """Approve pending rows and write the ledger as one header CSV folder
    with the ten source columns in order, replacing an earlier export."""
    write_csv(approve_pending(ledger), path, LEDGER_COLUMNS, mode="overwrite")


def ledger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settled ledger exported as CSV and read back."""
    path = os.path.join(run_dir(spark, "ledger-export"), "ledger")
    export_ledger(Tables(spark, data_dir).ledger, path)
    return read_csv(spark, path, LEDGER)


def load_master(spark: SparkSession, data_dir: str, target_dir: str) -> DataFrame:
    """Replace each master table under ``target_dir`` with a typed copy of
    its source, ``''`` made null.  Overwrite mode empties the target first,
    so a rerun replaces rather than appends.  Returns rows loaded per table."""
    t = Tables(spark, data_dir)
    counts = None
    for name in MASTER_TABLES:
        path = os.path.join(target_dir, name)
        ex.blanks_to_null(getattr(t, name)).write.mode("overwrite").parquet(path)
        c = spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_loaded"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def load_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer, card and card-type master tables."""
    return load_master(spark, data_dir, run_dir(spark, "master"))


def _card_updates(t: Tables) -> DataFrame:
    return ex.card_balance_updates(ex.typed_card_updates(t.card_updates))


def _customer_updates(t: Tables) -> DataFrame:
    u = t.customer_updates.distinct()
    typed = u.select(
        integer_text(F.col("customer_id")).alias("customer_id"),
        integer_text(F.col("credit_score"), "int").alias("credit_score"),
        F.col("credit_score").alias("_score_text"),
    )
    return ex.customer_score_updates(typed)


def updated_cards(t: Tables) -> DataFrame:
    return apply_updates(t.cards, _card_updates(t), "card_id", ["current_balance", "credit_limit"])


def updated_customers(t: Tables) -> DataFrame:
    return apply_updates(t.customers, _customer_updates(t), "customer_id", ["credit_score"])


def update_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the card export to cards by id, writing a new snapshot."""
    t = Tables(spark, data_dir)
    base = os.path.join(run_dir(spark, "cards"), "snapshots")
    commit_tables(spark, base, {"cards": updated_cards(t)})
    return read_committed(spark, base, "cards")


def update_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer export's scores by id, writing a new snapshot."""
    t = Tables(spark, data_dir)
    base = os.path.join(run_dir(spark, "customers"), "snapshots")
    commit_tables(spark, base, {"customers": updated_customers(t)})
    return read_committed(spark, base, "customers")


def serve_exports(spark: SparkSession, t: Tables, base: str) -> str:
    """Apply both exports to the master tables and commit, as one version under
    ``base``: ``cards``, ``customers``, the ``change_log`` of every value that
    changed, and ``skipped_rows`` with the export rows that were left out."""
    by_card = (t.cards, _card_updates(t), "card_id", ["credit_limit", "current_balance"])
    by_customer = (t.customers, _customer_updates(t), "customer_id", ["credit_score"])
    named = lambda name, df: df.select(F.lit(name).alias("table_name"), "*")
    changes = named("cards", value_changes(*by_card)).unionByName(named("customers", value_changes(*by_customer)))
    bad_money = [not_a_number(F.col(c), money_text(F.col(c))) for c in by_card[3]]
    bad_score = not_a_number(F.col("credit_score"), integer_text(F.col("credit_score"), "int"))
    skipped = named("cards", skipped_rows(t.cards, t.card_updates, "card_id", bad_money[0] | bad_money[1])).unionByName(
        named("customers", skipped_rows(t.customers, t.customer_updates, "customer_id", bad_score))
    )
    tables = {"cards": apply_updates(*by_card), "customers": apply_updates(*by_customer), "change_log": changes, "skipped_rows": skipped}
    return commit_tables(spark, base, tables)


def _serve(spark: SparkSession, data_dir: str) -> tuple[Tables, str]:
    t = Tables(spark, data_dir)
    base = os.path.join(run_dir(spark, "serving"), "snapshots")
    serve_exports(spark, t, base)
    return t, base


def serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both exports to the master tables in one commit and report
    the distinct export ids that matched and that were ignored."""
    t, _ = _serve(spark, data_dir)
    counts = {"cards": match_counts(t.cards, t.card_updates, "card_id"), "customers": match_counts(t.customers, t.customer_updates, "customer_id")}
    cards, customers = (df.select(F.lit(name).alias("table_name"), "*") for name, df in counts.items())
    return cards.unionByName(customers)


def skipped_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that serving leaves out of the master tables, and why, as
    committed together with these tables."""
    return read_committed(spark, _serve(spark, data_dir)[1], "skipped_rows")


def serving_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that serving the exports changes in the master tables, as
    committed with them, so that a wrong export can be traced and undone."""
    return read_committed(spark, _serve(spark, data_dir)[1], "change_log")


def undo_serving(spark: SparkSession, base: str) -> str:
    """Commit both master tables as they were before the newest version under
    ``base``, from its change log; returns the new version."""
    log = read_committed(spark, base, "change_log")
    keys = {"cards": "card_id", "customers": "customer_id"}
    restored = {
        name: undo_changes(read_committed(spark, base, name), log.where(F.col("table_name") == name), key) for name, key in keys.items()
    }
    return commit_tables(spark, base, restored)


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transaction file as JSON messages keyed by card to a
    folder topic, and return the published records."""
    target = os.path.join(run_dir(spark, "topic"), "transactions")
    publish(transaction_messages(Tables(spark, data_dir).transactions), target)
    return spark.read.parquet(target).select(
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), "seq"
    )


def merchant_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant master table, built from the names in transactions and ledger
    and committed together with the merchant of each of their rows."""
    t = Tables(spark, data_dir)
    base = os.path.join(run_dir(spark, "merchants"), "snapshots")
    link = lambda df: df.select("transaction_id", "card_id", "merchant_name", merchant_key(F.col("merchant_name")).alias("merchant_key"))
    names = [df.select("merchant_name", "card_id") for df in (t.transactions, t.ledger)]
    tables = {"merchants": merchants(names[0].unionByName(names[1])), "transaction_merchants": link(t.transactions), "ledger_merchants": link(t.ledger)}
    commit_tables(spark, base, tables)
    return read_committed(spark, base, "merchants")


#: The session setting with the secret behind the analysts' tokens.
TOKEN_SECRET = "spark.cardledger.tokenSecret"


def analyst_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger for analysts, committed with matching copies of cards and
    customers.  Tokens are the same in every run with the same ``TOKEN_SECRET``;
    without that setting, a run has a secret of its own that nobody keeps."""
    t = Tables(spark, data_dir)
    secret = spark.conf.get(TOKEN_SECRET, None) or secrets.token_hex(32)
    base = os.path.join(run_dir(spark, "analysts"), "snapshots")
    commit_tables(spark, base, anonymised(t.ledger, t.cards, t.customers, secret.encode()))
    return read_committed(spark, base, "ledger")
