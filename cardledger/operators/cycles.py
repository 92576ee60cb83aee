"""Day-by-day authorisation, settlement, rescoring and limit cuts.

Each day starts from the previous day's balances and limits, so days depend on
each other; but the rows of one card on one day can be folded on their own once
its balance and limit at the start of the day are known.  Two steps alternate:

* ``fold_runs`` folds the rows of many card-days in parallel, each from a start
  that is assumed.  It also tells for which other starts and limits the same rows
  would be accepted, so that its result holds for all of these, only shifted.
* ``follow_days`` goes through the days with all cards of its customers at once.
  Where an assumed start was too far off, it folds the rows again from the right
  one.  It has these rows only for card-days of ordinary size: a busy card has one
  short record for each day, so that its owner is no more work than any other, and
  its days go back to the first step.

Every further round settles at least one more day of each busy card.  Rules 1 and 3 do not depend on the
limit and come as a flag; rule 2 (half the limit) and rule 4 (running balance) use
the limit of the day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import event_time, utc_date, zip_code
from ..policy import DEFAULT_POLICY, Policy
from ..runtime import ensure_importable
from ..sources.tables import stored
from .authorize import cents, money_from_cents
from .fold import fold_arrays, fold_record_batches
from .profile import card_profile

SUMMARY_FIELDS = (
    "transactions", "accepted", "declined", "approved_cents", "customers_falling", "cards_cut", "balance_cents", "limit_cents",
)
#: What a fold leaves for each card-day: its rows and accepted rows, the assumed
#: start, the end, and the bounds within which the same rows are accepted.
RUN_FIELDS = ("rows", "accepted", "start", "end", "highest", "refused", "fitting", "large")
#: Card-days with up to so many rows take them along.
ORDINARY_ROWS = 10_000
NEVER = np.iinfo("i8").max // 4


def fold_runs(moves: DataFrame, starts: DataFrame, policy: Policy = DEFAULT_POLICY, ordinary_rows: int = ORDINARY_ROWS) -> DataFrame:
    """Folds the rows (``moves``) of the card-days in ``starts`` (``card_id, day,
    start, limit, n``, the number of rows), one record of ``RUN_FIELDS`` for each,
    with its ``moves`` if it is of ordinary size."""
    part, whole = policy.large_amount_share
    size = F.abs("amount_cents") * whole
    rows = moves.join(starts, ["card_id", "day"]).select(
        "card_id", "day", "seq", "amount_cents", "pre_declined",
        # Neighbours with equal hashes would be folded as one, which no data reaches.
        F.xxhash64("card_id", "day").alias("run"),
        (~F.col("pre_declined") & (size < F.col("limit") * part)).alias("candidate"),
        F.col("limit").alias("limit_cents"), F.col("start").alias("opening_cents"), "n",
    )
    ordered = rows.repartition("card_id", "day").sortWithinPartitions("card_id", "day", "seq")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    folded = ordered.mapInArrow(
        lambda batches: fold_record_batches(batches, "run"), schema + ", balance_cents long, over_limit boolean"
    )
    taken = F.col("candidate") & ~F.col("over_limit")
    least = lambda condition, value: F.coalesce(F.min(F.when(condition, value)), F.lit(NEVER))
    most = lambda condition, value: F.coalesce(F.max(F.when(condition, value)), F.lit(-NEVER))
    return folded.groupBy("card_id", "day").agg(
        F.count("*").alias("rows"),
        F.count(F.when(taken, 1)).alias("accepted"),
        F.first("opening_cents").alias("start"),
        (F.first("opening_cents") + F.coalesce(F.sum(F.when(taken, F.col("amount_cents"))), F.lit(0))).alias("end"),
        most(taken, F.col("balance_cents")).alias("highest"),
        least(F.col("over_limit"), F.col("balance_cents") + F.col("amount_cents")).alias("refused"),
        most(F.col("candidate"), size).alias("fitting"),
        least(~F.col("candidate") & ~F.col("pre_declined"), size).alias("large"),
        F.array_sort(
            F.collect_list(F.when(F.col("n") <= ordinary_rows, F.struct("seq", "amount_cents", "pre_declined")))
        ).alias("moves"),
    )


def _score_change(balance: np.ndarray, limit: np.ndarray, policy: Policy) -> np.ndarray:
    """The usage band's change for total balances and limits in cents."""
    # No limit counts as no usage.
    balance, limit = np.where(limit <= 0, 0, balance), np.where(limit <= 0, 1, limit)
    in_band = [100 * balance <= bound * limit for bound, _ in policy.usage_bands]
    changes = [change for _, change in policy.usage_bands]
    return np.select([balance < 0, *in_band], [policy.negative_usage_change, *changes], policy.above_bands)


def _cut(limit: np.ndarray, change: np.ndarray, policy: Policy) -> np.ndarray:
    """Limits after a fall, rounded to a multiple with ties to even."""
    percent = np.select(
        [change <= at for at, _ in policy.cut_factors], [int(100 * f) for _, f in policy.cut_factors], int(100 * policy.default_cut_factor)
    )
    step = 100 * 10**-policy.limit_rounding_digits
    whole, part = np.divmod(limit, 100 * step)
    steps, rest = np.divmod(part * percent, 100 * step)
    steps += whole * percent
    return step * (steps + ((2 * rest > 100 * step) | ((2 * rest == 100 * step) & (steps % 2 == 1))))


FOLLOWED = "day int, card_id long, start long, limit long, " + ", ".join(f"{n} long" for n in SUMMARY_FIELDS)


def _refold(moves: pa.ListArray, start: np.ndarray, limit: np.ndarray, policy: Policy) -> tuple[np.ndarray, np.ndarray]:
    """The accepted rows and the end of card-days with these rows."""
    sizes = np.diff(moves.offsets.to_numpy())
    rows = moves.flatten()
    amount, run = rows.field("amount_cents").to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    part, whole = policy.large_amount_share
    fits = np.abs(amount) * whole < limit[run] * part
    candidate = fits & ~rows.field("pre_declined").to_numpy(zero_copy_only=False)
    balance, over = fold_arrays(run, amount, candidate, limit[run], start[run])
    return np.bincount(run, candidate & ~over, len(sizes)).astype("i8"), balance[np.cumsum(sizes) - 1]


def follow_days(batches: Iterator, n_days: int, policy: Policy = DEFAULT_POLICY) -> Iterator:
    """``mapInArrow`` body over cards with their ``runs``, all cards of a customer
    in one partition.  Yields one summary per day, without a card, and the
    card-days to fold again, without a summary."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    column = lambda name: table.column(name).combine_chunks()
    numbers = lambda name: column(name).fill_null(0).to_numpy()
    # Cards without an owner stand for one unknown customer, who is not rescored.
    _, owner = np.unique(numbers("customer_id"), return_inverse=True)
    found = column("customer_found").to_numpy(zero_copy_only=False)
    balance, limit = numbers("balance_cents").copy(), numbers("limit_cents").copy()
    has_limit = column("limit_cents").is_valid().to_numpy(zero_copy_only=False)
    card_id = numbers("card_id")

    runs = column("runs")
    of_card = np.repeat(np.arange(len(card_id)), np.diff(runs.offsets.to_numpy()))
    flat = runs.flatten()
    run = {name: flat.field(name).to_numpy() for name in ("day", *RUN_FIELDS)}
    moves, has_moves = flat.field("moves"), flat.field("moves").value_lengths().to_numpy() > 0
    by_day = np.argsort(run["day"], kind="stable")
    bounds = np.searchsorted(run["day"][by_day], np.arange(n_days + 1))

    def per_owner(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(owner.max() + 1, "i8")
        np.add.at(sums, owner, values)
        return sums

    part, _ = policy.large_amount_share
    for day in range(n_days):
        today = by_day[bounds[day] : bounds[day + 1]]
        cards, r = of_card[today], {name: values[today] for name, values in run.items()}
        start, now = balance[cards], limit[cards]
        shift = start - r["start"]
        holds = (r["highest"] + shift <= now) & (r["refused"] + shift > now) & (r["fitting"] < now * part) & (r["large"] >= now * part)
        accepted, end = r["accepted"], r["end"] + shift
        fold = ~holds & has_moves[today]
        if fold.any():
            accepted[fold], end[fold] = _refold(moves.take(pa.array(today[fold])), start[fold], now[fold], policy)
        again = ~holds & ~fold
        balance[cards] = end
        change = _score_change(per_owner(balance), per_owner(limit), policy)[owner]
        falls = found & (change < 0)
        new_limit = np.where(falls & has_limit & (limit >= 0), _cut(limit, change, policy), limit)
        summary = [
            r["rows"].sum(), accepted.sum(), (r["rows"] - accepted).sum(), (end - start).sum(),
            len(np.unique(owner[falls])), (new_limit != limit).sum(), balance.sum(), new_limit.sum(),
        ]
        limit = new_limit
        n = int(again.sum())
        first = lambda value: pa.array([value] + [None] * n, pa.int64())
        rest = lambda values: pa.array([None, *values[again].tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([day] * (n + 1), pa.int32()), rest(card_id[cards]), rest(start), rest(now), *[first(int(v)) for v in summary]],
            names=["day", "card_id", "start", "limit", *SUMMARY_FIELDS],
        )


def daily_cycle_summary(
    transactions: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    ordinary_rows: int = ORDINARY_ROWS,
) -> DataFrame:
    """One row per UTC event day: ``day, transactions, accepted, declined,
    approved_amount, customers_falling, cards_cut, total_balance,
    total_limit`` after that day's settlement.  Transactions without a
    readable event time, or that cannot be judged (no card id or amount, a
    card with a null limit or balance), take no part."""
    spark = transactions.sparkSession
    ensure_importable(spark)
    dated = transactions.withColumn("date", utc_date(event_time(F.col("timestamp")))).where("date IS NOT NULL")
    days = [r.date for r in dated.select("date").distinct().orderBy("date").collect()]
    if not days:
        return spark.createDataFrame([], "day date, transactions long")
    profile = card_profile(cards, customers).select(
        "card_id", "customer_id", "customer_found", "customer_zip",
        cents(F.col("credit_limit")).alias("limit_cents"), cents(F.col("current_balance")).alias("balance_cents"),
    )
    day = (F.array_position(F.array(*[F.lit(d) for d in days]), F.col("date")) - 1).cast("int")
    pre_declined = rules.negative_amount(F.col("amount"), F.col("transaction_type"), policy)
    if policy.compare_locations:
        pre_declined |= rules.far_location(F.col("customer_zip"), zip_code(F.col("location")))
    known = F.col("customer_found").isNotNull()
    # Unknown cards have limit 0, so every one of their rows is declined.
    moves = stored(
        dated.where("card_id IS NOT NULL AND amount IS NOT NULL")
        .join(profile, "card_id", "left")
        .where(~known | F.col("limit_cents").isNotNull() & F.col("balance_cents").isNotNull())
        .select("card_id", day.alias("day"), F.col("transaction_id").alias("seq"), cents(F.col("amount")).alias("amount_cents"),
                pre_declined.alias("pre_declined"), known.alias("known")),
        "day-moves",
    )
    of_cards = moves.where("known").drop("known")
    opening = profile.select("card_id", F.col("balance_cents").alias("start"), F.col("limit_cents").alias("limit"))
    sizes = of_cards.groupBy("card_id", "day").agg(F.count("*").alias("n"))
    runs = stored(fold_runs(of_cards, sizes.join(opening, "card_id"), policy, ordinary_rows), "day-runs")
    while True:
        per_card = runs.groupBy("card_id").agg(F.collect_list(F.struct("day", *RUN_FIELDS, "moves")).alias("runs"))
        rows = profile.drop("customer_zip").join(per_card, "card_id", "left")
        rows = rows.withColumn("runs", F.coalesce("runs", F.array().cast(per_card.schema["runs"].dataType)))
        n_days = len(days)
        followed = stored(rows.repartition("customer_id").mapInArrow(lambda b: follow_days(b, n_days, policy), FOLLOWED), "days")
        again = followed.where("card_id IS NOT NULL").select("card_id", "day", "start", "limit")
        if again.isEmpty():
            break
        folded = fold_runs(of_cards, again.join(sizes, ["card_id", "day"]), policy, ordinary_rows)
        runs = stored(runs.join(again, ["card_id", "day"], "left_anti").unionByName(folded), "day-runs")
    unknown = moves.where("NOT known").groupBy("day").agg(F.count("*").alias("transactions"))
    zeros = {n: F.lit(0).cast("long") for n in SUMMARY_FIELDS} | {"transactions": F.col("transactions"), "declined": F.col("transactions")}
    parts = followed.where("card_id IS NULL").select("day", *SUMMARY_FIELDS).unionByName(
        unknown.select("day", *[c.alias(n) for n, c in zeros.items()])
    )
    sums = parts.groupBy("day").agg(*[F.sum(n).alias(n) for n in SUMMARY_FIELDS])
    return sums.select(
        F.element_at(F.array(*[F.lit(d) for d in days]), F.col("day") + 1).alias("day"),
        "transactions",
        "accepted",
        "declined",
        money_from_cents(F.col("approved_cents")).alias("approved_amount"),
        "customers_falling",
        "cards_cut",
        money_from_cents(F.col("balance_cents")).alias("total_balance"),
        money_from_cents(F.col("limit_cents")).alias("total_limit"),
    ).orderBy("day")
