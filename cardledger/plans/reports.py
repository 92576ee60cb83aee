"""Reports over the ledger, cards and transactions.

Grouped reports aggregate before they join, so a hot card or merchant
shrinks to one partial row per map task before any shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import event_time, expiration_last_day, is_blank, utc_date, zip_code
from ..operators.balances import balances_over_period
from ..operators.ordered import with_previous
from ..policy import APPROVED, DECLINED, DEFAULT_POLICY, PENDING
from ..schemas import MONEY_SQL
from ..sources.tables import Tables


def _zero():
    return F.lit(0).cast(MONEY_SQL)


def _accepted():
    return F.col("status").isin(PENDING, APPROVED)


def _declined():
    return F.col("status") == DECLINED


def merchant_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, declined rows and decline rate per exact merchant name."""
    ledger = Tables(spark, data_dir).ledger
    return (
        ledger.groupBy("merchant_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(_declined(), 1)).alias("declined"))
        .withColumn("decline_rate", F.col("declined").cast("double") / F.col("rows").cast("double"))
    )


def card_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: ledger rows, accepted and declined counts, accepted amount
    and the highest transaction id."""
    ledger = Tables(spark, data_dir).ledger.where(F.col("card_id").isNotNull())
    return ledger.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(_accepted(), 1)).alias("accepted_rows"),
        F.count(F.when(_declined(), 1)).alias("declined_rows"),
        F.coalesce(F.sum(F.when(_accepted(), F.col("amount"))), _zero()).cast(MONEY_SQL).alias("accepted_amount"),
        F.max("transaction_id").alias("last_transaction_id"),
    )


def customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period statement per customer with cards: opening balance, accepted
    charges and credits, closing balance and accepted row count."""
    t = Tables(spark, data_dir)
    acc = t.ledger.where(_accepted() & F.col("card_id").isNotNull())
    per_card = acc.groupBy("card_id").agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("charges"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("credits"),
        F.count(F.lit(1)).alias("accepted_rows"),
    )
    per_customer = (
        t.cards.select("card_id", "customer_id", "current_balance")
        .join(per_card, "card_id", "left")
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum("current_balance"), _zero()).alias("opening_balance"),
            F.coalesce(F.sum("charges"), _zero()).alias("charges"),
            F.coalesce(F.sum("credits"), _zero()).alias("credits"),
            F.coalesce(F.sum("accepted_rows"), F.lit(0)).cast("long").alias("accepted_rows"),
        )
    )
    return per_customer.join(t.customers.select("customer_id"), "customer_id").select(
        "customer_id",
        F.col("opening_balance").cast(MONEY_SQL).alias("opening_balance"),
        F.col("charges").cast(MONEY_SQL).alias("charges"),
        F.col("credits").cast(MONEY_SQL).alias("credits"),
        (F.col("opening_balance") + F.col("charges") + F.col("credits")).cast(MONEY_SQL).alias("closing_balance"),
        "accepted_rows",
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once and what they charge."""
    tx = Tables(spark, data_dir).transactions
    return (
        tx.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("card_id").alias("card_id"), F.max("amount").alias("amount"))
        .where(F.col("copies") > 1)
        .withColumn("total_charged", (F.col("amount") * F.col("copies")).cast(MONEY_SQL))
    )


def refund_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds and cancellations whose link is missing, unknown, on another
    card, not earlier, or smaller than the refund."""
    tx = Tables(spark, data_dir).transactions
    subject = (
        tx.where(F.col("transaction_type").isin(*DEFAULT_POLICY.exempt_types))
        .select("transaction_id", "card_id", "amount", "related_transaction_id")
        .dropDuplicates(["transaction_id"])
    )
    originals = tx.select(
        F.col("transaction_id").alias("related_transaction_id"),
        F.lit(True).alias("_found"),
        F.col("card_id").alias("_orig_card"),
        F.col("amount").alias("_orig_amount"),
    ).dropDuplicates(["related_transaction_id"])
    j = subject.join(originals, "related_transaction_id", "left")
    problem = (
        F.when(F.col("related_transaction_id").isNull(), F.lit("missing_link"))
        .when(F.col("_found").isNull(), F.lit("unknown_original"))
        .when(~F.coalesce(F.col("_orig_card") == F.col("card_id"), F.lit(False)), F.lit("other_card"))
        .when(F.col("related_transaction_id") >= F.col("transaction_id"), F.lit("not_earlier"))
        .when(F.abs(F.col("amount")) > F.abs(F.col("_orig_amount")), F.lit("exceeds_original"))
    )
    return j.select("transaction_id", "related_transaction_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling references between the tables, one row per relation.

    Transaction-side ids are counted per id first (a partial aggregate), so
    the anti-joins see one row per distinct id, not one per transaction."""
    t = Tables(spark, data_dir)

    def dangling(ids: DataFrame, col: str, known: DataFrame, known_col: str, relation: str) -> DataFrame:
        counted = ids.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        missing = counted.join(known.select(F.col(known_col).alias(col)).distinct(), col, "left_anti")
        return missing.agg(
            F.lit(relation).alias("relation"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.col(col)).alias("distinct_ids"),
        )

    parts = [
        dangling(t.cards.select("customer_id"), "customer_id", t.customers, "customer_id", "cards_customer"),
        dangling(
            t.transactions.select("card_id").where(F.col("card_id").isNotNull()),
            "card_id", t.cards, "card_id", "transactions_card",
        ),
        dangling(t.ledger.select("card_id").where(F.col("card_id").isNotNull()), "card_id", t.cards, "card_id", "ledger_card"),
        dangling(
            t.cards.select("card_type_id").where(F.col("card_type_id").isNotNull()),
            "card_type_id", t.credit_card_types, "card_type_id", "cards_card_type",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def card_type_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose type is unknown, whose owner is unknown, or whose owner's
    score or limit lies outside the card type's ranges."""
    t = Tables(spark, data_dir)
    types = t.credit_card_types.select(
        "card_type_id", F.lit(True).alias("_type"), "credit_score_min", "credit_score_max",
        "credit_limit_min", "credit_limit_max",
    )
    owners = t.customers.select("customer_id", F.lit(True).alias("_owner"), "credit_score")
    j = t.cards.select("card_id", "customer_id", "card_type_id", "credit_limit").join(types, "card_type_id", "left").join(
        owners, "customer_id", "left"
    )
    problem = (
        F.when(F.col("_type").isNull(), F.lit("unknown_type"))
        .when(F.col("_owner").isNull(), F.lit("unknown_customer"))
        .when(
            F.col("credit_score").isNotNull()
            & ~F.col("credit_score").between(F.col("credit_score_min"), F.col("credit_score_max")),
            F.lit("score_out_of_range"),
        )
        .when(
            F.col("credit_limit").isNotNull()
            & ~F.col("credit_limit").between(F.col("credit_limit_min"), F.col("credit_limit_max")),
            F.lit("limit_out_of_range"),
        )
    )
    return j.select("card_id", "card_type_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def card_type_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, limits, balances and billed annual fees per card type,
    including unknown types and types without cards."""
    t = Tables(spark, data_dir)
    per_type = t.cards.groupBy("card_type_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.coalesce(F.sum("credit_limit"), _zero()).alias("total_limit"),
        F.coalesce(F.sum("current_balance"), _zero()).alias("total_balance"),
    )
    types = t.credit_card_types.select(
        F.col("card_type_id").alias("_tid"), F.col("name").alias("type_name"), "annual_fee"
    )
    j = per_type.join(types, per_type["card_type_id"] == types["_tid"], "full_outer")
    cards = F.coalesce(F.col("cards"), F.lit(0)).cast("long")
    return j.select(
        F.coalesce(F.col("card_type_id"), F.col("_tid")).alias("card_type_id"),
        "type_name",
        cards.alias("cards"),
        F.coalesce(F.col("total_limit"), _zero()).cast(MONEY_SQL).alias("total_limit"),
        F.coalesce(F.col("total_balance"), _zero()).cast(MONEY_SQL).alias("total_balance"),
        (F.col("annual_fee") * cards).cast(MONEY_SQL).alias("annual_fees"),
    )


def daily_authorization_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows and amounts per UTC event day and status."""
    ledger = Tables(spark, data_dir).ledger
    day = utc_date(event_time(F.col("timestamp")))
    return ledger.groupBy(day.alias("day"), F.col("status")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY_SQL).alias("amount_total"),
    )


def over_limit_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose opening balance already exceeds their limit."""
    cards = Tables(spark, data_dir).cards
    return cards.where(F.col("current_balance") > F.col("credit_limit")).select(
        "card_id",
        "customer_id",
        "credit_limit",
        "current_balance",
        (F.col("current_balance") - F.col("credit_limit")).cast(MONEY_SQL).alias("excess"),
    )


def ledger_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ledger rows whose running balance is not the previous
    accepted balance (or the card's opening balance) plus the amount.

    The previous row of a card comes from a range-partitioned ordered scan
    (``operators.ordered``), so a busy card is spread over many tasks
    rather than gathered into one window partition."""
    t = Tables(spark, data_dir)
    acc = t.ledger.where(_accepted() & F.col("card_id").isNotNull() & F.col("amount").isNotNull()).distinct()
    order = ["transaction_id", "pending_balance"] + [
        c for c in acc.columns if c not in ("card_id", "transaction_id", "pending_balance")
    ]
    prev = with_previous(acc, "card_id", order, ["pending_balance"])
    opening = t.cards.select("card_id", F.col("current_balance").alias("_open"))
    j = prev.join(opening, "card_id", "left")
    before = F.when(F.col("has_prev"), F.col("prev_pending_balance")).otherwise(F.coalesce(F.col("_open"), _zero()))
    expected = (before + F.col("amount")).cast(MONEY_SQL)
    out = j.select("transaction_id", "card_id", expected.alias("expected"), "pending_balance")
    return out.where(
        F.col("pending_balance").isNull() | ~F.col("expected").eqNullSafe(F.col("pending_balance"))
    )


def expired_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions on cards after their expiration month, per card.

    Transactions are first reduced to one row per (card, UTC day), so the
    join with cards sees at most one row per card-day."""
    t = Tables(spark, data_dir)
    per_day = (
        t.transactions.where(F.col("card_id").isNotNull())
        .withColumn("day", utc_date(event_time(F.col("timestamp"))))
        .where(F.col("day").isNotNull())
        .groupBy("card_id", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount_total"))
    )
    cards = t.cards.select("card_id", "expiration_date", expiration_last_day(F.col("expiration_date")).alias("_valid_to"))
    j = per_day.join(cards.where(F.col("_valid_to").isNotNull()), "card_id").where(F.col("day") > F.col("_valid_to"))
    return j.groupBy("card_id", "expiration_date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("amount_total").cast(MONEY_SQL).alias("amount_total"),
    )


def top_merchants_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty merchants with the largest accepted spend (a top-k)."""
    ledger = Tables(spark, data_dir).ledger
    spend = (
        ledger.where(_accepted() & F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(F.coalesce(F.sum("amount"), _zero()).cast(MONEY_SQL).alias("spend"), F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("spend").desc(), F.col("merchant_name").asc()]
    top = spend.orderBy(*order).limit(20)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "merchant_name", "spend", "rows")


def top_cards_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest cards and their share of all transaction rows."""
    tx = Tables(spark, data_dir).transactions
    total = tx.agg(F.count(F.lit(1))).scalar()
    per_card = tx.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("card_id").asc()]
    top = per_card.orderBy(*order).limit(10)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "card_id",
        "rows",
        (F.col("rows").cast("double") / total.cast("double")).alias("share"),
    )


def customers_without_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose address yields no home ZIP, and why."""
    c = Tables(spark, data_dir).customers
    reason = (
        F.when(F.col("address").isNull(), F.lit("null_address"))
        .when(is_blank(F.col("address")), F.lit("blank_address"))
        .when(zip_code(F.col("address")).isNull(), F.lit("no_zip"))
    )
    return c.select("customer_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def transaction_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction type spellings, their counts and whether rule 1
    exempts them."""
    tx = Tables(spark, data_dir).transactions
    return tx.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("negative_rows"),
    ).withColumn(
        "exempt", F.coalesce(F.col("transaction_type").isin(*DEFAULT_POLICY.exempt_types), F.lit(False))
    )


def pending_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted but unsettled exposure and remaining headroom per card."""
    t = Tables(spark, data_dir)
    pend = (
        t.ledger.where((F.col("status") == PENDING) & F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("pending_rows"), F.coalesce(F.sum("amount"), _zero()).alias("pending_amount"))
    )
    j = pend.join(t.cards.select("card_id", "credit_limit", "current_balance"), "card_id", "left")
    return j.select(
        "card_id",
        "pending_rows",
        F.col("pending_amount").cast(MONEY_SQL).alias("pending_amount"),
        "credit_limit",
        (F.col("credit_limit") - F.coalesce(F.col("current_balance"), _zero()) - F.col("pending_amount"))
        .cast(MONEY_SQL)
        .alias("headroom"),
    )


# Master-data formats: phone 'NNN-NNN-NNNN', card number 'NNNN-NNNN-NNNN-NNNN'
# (ASCII digits), expiration 'MM/yy' with MM 01-12, and an email with one '@',
# text on both sides and no white space.
PHONE_PATTERN = r"^[0-9]{3}-[0-9]{3}-[0-9]{4}\z"
CARD_NUMBER_PATTERN = r"^[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}\z"
EXPIRATION_MM_YY_PATTERN = r"^(0[1-9]|1[0-2])/[0-9]{2}\z"
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\z"


def _present(c):
    return c.isNotNull() & (c != "")


def _checks(pairs):
    return F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs])))


def master_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each customer and card master row breaks, one row per
    (table, record, problem).  A single pass over each table, no shuffle."""
    t = Tables(spark, data_dir)
    cu = t.customers
    customer_problems = cu.select(
        F.lit("customers").alias("table_name"),
        F.col("customer_id").alias("record_id"),
        _checks(
            [
                ("missing_address", is_blank(F.col("address"))),
                ("bad_phone", _present(F.col("phone_number")) & ~F.col("phone_number").rlike(PHONE_PATTERN)),
                ("bad_email", _present(F.col("email")) & ~F.col("email").rlike(EMAIL_PATTERN)),
                ("score_out_of_range", ~F.col("credit_score").between(300, 850)),
            ]
        ).alias("problem"),
    )
    ca = t.cards
    card_problems = ca.select(
        F.lit("cards").alias("table_name"),
        F.col("card_id").alias("record_id"),
        _checks(
            [
                ("bad_card_number", ~F.coalesce(F.col("card_number").rlike(CARD_NUMBER_PATTERN), F.lit(False))),
                ("bad_expiration", ~F.coalesce(F.col("expiration_date").rlike(EXPIRATION_MM_YY_PATTERN), F.lit(False))),
                ("missing_limit", F.col("credit_limit").isNull()),
                ("missing_balance", F.col("current_balance").isNull()),
            ]
        ).alias("problem"),
    )
    return customer_problems.unionByName(card_problems)


#: The month that the tables cover.
PERIOD = date(2026, 3, 1), date(2026, 3, 31)


def average_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's average and highest end-of-day balance over the month, the
    base for interest and usage reviews."""
    t = Tables(spark, data_dir)
    return balances_over_period(t.ledger, t.cards, *PERIOD)


def card_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the month's bill of each card holds besides its spending: the rewards
    earned on purchases less refunds, and the annual fee in the month of issue."""
    t = Tables(spark, data_dir)
    earning = F.col("transaction_type").isin("purchase", *DEFAULT_POLICY.exempt_types)
    spend = t.ledger.where(_accepted() & earning).groupBy("card_id").agg(F.sum("amount").alias("_spend"))
    types = t.credit_card_types.select("card_type_id", F.col("annual_fee").alias("_fee"), "rewards_rate")
    issued, (first, _) = F.col("issue_date"), PERIOD
    due = F.coalesce((F.month(issued) == first.month) & (F.year(issued) < first.year), F.lit(False))
    total = F.coalesce("_spend", _zero()).cast(MONEY_SQL)
    joined = t.cards.join(spend, "card_id", "left").join(types, "card_type_id", "left")
    return joined.select(
        "card_id",
        "card_type_id",
        total.alias("earning_spend"),
        (total.cast("double") * F.col("rewards_rate")).alias("rewards"),
        F.when(F.col("_fee").isNotNull(), F.when(due, F.col("_fee")).otherwise(_zero())).cast(MONEY_SQL).alias("annual_fee"),
    )


def rapid_location_changes(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Transactions in another ZIP region than the card's previous one, at most an
    hour later: a sign of a copied card that the comparison with the holder's home
    misses."""
    tx = Tables(spark, data_dir).transactions.where("card_id IS NOT NULL").select(
        "transaction_id", "card_id", event_time(F.col("timestamp")).alias("time"),
        F.substring(zip_code(F.col("location")), 1, 1).alias("region"),
    )
    known = tx.where("time IS NOT NULL AND region IS NOT NULL").dropDuplicates(["transaction_id"])
    pairs = with_previous(known, "card_id", ["time", "transaction_id"], ["transaction_id", "region", "time"])
    soon = F.unix_micros("time") - F.unix_micros("prev_time") <= minutes * 60_000_000
    return pairs.where(F.col("has_prev") & soon & (F.col("region") != F.col("prev_region"))).select(
        "transaction_id", "card_id", "region",
        F.col("prev_transaction_id").alias("previous_transaction_id"), F.col("prev_region").alias("previous_region"),
    )
