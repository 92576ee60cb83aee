"""Table schemas shared by every reader, writer and query.

Money is exact ``decimal(18,2)``; ids are ``bigint``.  The text exports
(``card_updates``, ``customer_updates``) and the topic feed keep their
raw string form and are typed by ``functions.text``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_SQL = "decimal(18,2)"


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("phone_number", StringType()),
    ("address", StringType()),
    ("email", StringType()),
    ("credit_score", IntegerType()),
    ("annual_income", MONEY),
)

CARDS = _struct(
    ("card_id", LongType()),
    ("customer_id", LongType()),
    ("card_type_id", IntegerType()),
    ("card_number", StringType()),
    ("expiration_date", StringType()),
    ("credit_limit", MONEY),
    ("current_balance", MONEY),
    ("issue_date", DateType()),
)

CARD_TYPES = _struct(
    ("card_type_id", IntegerType()),
    ("name", StringType()),
    ("credit_score_min", IntegerType()),
    ("credit_score_max", IntegerType()),
    ("credit_limit_min", MONEY),
    ("credit_limit_max", MONEY),
    ("annual_fee", MONEY),
    ("rewards_rate", DoubleType()),
)

TRANSACTIONS = _struct(
    ("transaction_id", LongType()),
    ("card_id", LongType()),
    ("merchant_name", StringType()),
    ("timestamp", StringType()),
    ("amount", MONEY),
    ("location", StringType()),
    ("transaction_type", StringType()),
    ("related_transaction_id", LongType()),
)

LEDGER = StructType(
    TRANSACTIONS.fields
    + [StructField("status", StringType(), True), StructField("pending_balance", MONEY, True)]
)

TRANSACTION_FEED = _struct(
    ("topic_offset", LongType()),
    ("topic_partition", IntegerType()),
    ("publish_time", TimestampType()),
    ("value", StringType()),
)

CARD_UPDATES = _struct(*[(f.name, StringType()) for f in CARDS.fields])
CUSTOMER_UPDATES = _struct(*[(f.name, StringType()) for f in CUSTOMERS.fields])

# The columns of a transaction, in the order the topic and files carry them.
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]
# The ten ledger columns in the order downstream loaders expect.
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
CARD_COLUMNS = [f.name for f in CARDS.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]

TABLE_SCHEMAS = {
    "customers": CUSTOMERS,
    "cards": CARDS,
    "credit_card_types": CARD_TYPES,
    "transactions": TRANSACTIONS,
    "ledger": LEDGER,
    "transaction_feed": TRANSACTION_FEED,
    "card_updates": CARD_UPDATES,
    "customer_updates": CUSTOMER_UPDATES,
}

__all__ = [
    "CARDS",
    "CARD_COLUMNS",
    "CARD_TYPES",
    "CARD_UPDATES",
    "CUSTOMERS",
    "CUSTOMER_COLUMNS",
    "CUSTOMER_UPDATES",
    "LEDGER",
    "LEDGER_COLUMNS",
    "MONEY",
    "MONEY_SQL",
    "TABLE_SCHEMAS",
    "TRANSACTIONS",
    "TRANSACTION_COLUMNS",
    "TRANSACTION_FEED",
]
