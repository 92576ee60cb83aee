"""Detection of secrets: known formats, and strings that look random.

Assignments, access keys and long hexadecimal runs count as they are.  Other
long strings are tested for randomness over the alphabet that their characters
imply: chi-squared uniformity of characters and of their classes, a runs test
and lag-one serial correlation.  The classes tell long words and identifiers,
which have many vowels and few digits, from keys that happen to have no digit.
The hypothesis of a test is that the string is random.  Benjamini-Hochberg
control within each length class decides which strings fail it and are plain
text; the others are reported as ``random``.

Null and empty texts have no spans; repeated rows are scanned one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text as T

_NAME = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
ASSIGN = _NAME + r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
OTHER = r"[A-Za-z0-9+/_-]{20,}"

#: Alphabets by the characters that imply them, narrowest first.
ALPHABETS = [
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    (r"^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    (r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (r"^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
]
#: Vowels, other letters by case, digits, and signs.
CLASSES = ["AEIOUaeiou", "B-DF-HJ-NP-TV-Z", "b-df-hj-np-tv-z", "0-9", "+/_-"]
#: Lower bounds of the length classes.
LENGTH_CLASSES = [20, 32, 64]
BINS = 400  # p-values are binned by 20 * -ln(p)


def _two_sided(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal, by a logistic approximation."""
    x = F.least(F.abs(z), F.lit(8.0))
    return 2 / (1 + F.exp(0.07056 * x * x * x + 1.5976 * x))


def _class_deviation(match: Column, alphabet: Column) -> Column:
    """How far the counts of character classes lie from those of a random
    string: a chi-squared statistic as a standard normal (Wilson-Hilferty)."""
    n, k = F.length(match), F.length(alphabet)
    total, kinds = F.lit(0.0), F.lit(-1)
    for letters in CLASSES:
        expected = n * F.length(F.regexp_replace(alphabet, f"[^{letters}]", "")) / k
        seen = F.length(F.regexp_replace(match, f"[^{letters}]", ""))
        total += F.when(expected > 0, F.pow(seen - expected, F.lit(2)) / expected).otherwise(0.0)
        kinds += (expected > 0).cast("int")
    spread = 2 / (9 * kinds)
    return (F.pow(total / kinds, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)


def _tested(match: Column) -> Column:
    """Bonferroni-combined p-value of the four tests for one string; null if
    its characters imply no alphabet or it has no letter."""
    alphabet = F.lit(None).cast("string")
    for pattern, letters in reversed(ALPHABETS):
        alphabet = F.when(match.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    # Bound to a variable, so that it's found once and not for every character.
    return F.transform(F.array(alphabet), lambda a: _p_value(match, a))[0]


def _p_value(match: Column, alphabet: Column) -> Column:
    n, k = F.length(match).cast("double"), F.length(alphabet).cast("double")
    squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda s, a: s + F.when(a != "", F.pow(F.length(match) - F.length(F.replace(match, a, F.lit(""))), F.lit(2))).otherwise(0.0),
    )
    chi = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    classes = _class_deviation(match, alphabet)
    # Position in the alphabet, centred on its middle, in one pass: high
    # characters, changes of side, and products of neighbours.
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("last", "high", "runs", "products", "squares")])

    def step(acc: Column, c: Column) -> Column:
        v = F.instr(alphabet, c) - (k + 1) / 2
        return F.struct(
            v.alias("last"),
            (acc["high"] + (v > 0).cast("double")).alias("high"),
            (acc["runs"] + ((v > 0) != (acc["last"] > 0)).cast("double")).alias("runs"),
            (acc["products"] + v * acc["last"]).alias("products"),
            (acc["squares"] + v * v).alias("squares"),
        )

    def combine(acc: Column) -> Column:
        mixed = 2 * acc["high"] * (n - acc["high"])
        mean = mixed / n
        spread = F.sqrt(F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(0.01)))
        runs = (acc["runs"] - mean) / spread
        serial = acc["products"] / F.greatest(acc["squares"], F.lit(1.0)) * F.sqrt(n)
        return F.least(F.lit(1.0), 4 * F.least(_two_sided(F.greatest(chi, F.lit(0.0))), _two_sided(F.greatest(classes, F.lit(0.0))), _two_sided(runs), _two_sided(serial)))

    chars = F.filter(F.split(match, ""), lambda c: c != "")
    return F.when(match.rlike("[A-Za-z]") & alphabet.isNotNull(), F.aggregate(chars, zero, step, combine))


def _spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (sure spans) and ``others`` (strings with the
    p-value of being random and their length class) for every row."""
    text = F.col("text")
    rows = T.texts(docs, "doc_id")
    for name, pattern in (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("other", OTHER)):
        rows = rows.withColumn("m_" + name, T.matches(text, pattern)).withColumn(
            name, T.located(text, pattern, F.col("m_" + name))
        )
    value = lambda s: F.length(F.regexp_replace(s["match"], "^" + _NAME, ""))
    base = F.concat(
        _spans(F.filter("assign", lambda s: value(s) >= 6), "assign", 0), _spans(F.col("access"), "access", 1), _spans(F.col("hex"), "hex", 2)
    )
    length_class = lambda s: F.size(F.filter(F.array(*map(F.lit, LENGTH_CLASSES)), lambda low: low <= F.length(s["match"])))
    tested = F.transform(
        T.apart(F.col("other"), F.col("base")),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), length_class(s).alias("length_class"), _tested(s["match"]).alias("p")),
    )
    return rows.withColumn("base", F.array_sort(base)).select(
        "doc_id", "base", F.filter(tested, lambda s: s["p"].isNotNull()).alias("others")
    )


def text_limits(candidates: DataFrame, rate: float = 0.05) -> dict[int, float]:
    """For each length class, the p-value up to which strings are plain text
    at false-discovery rate ``rate``.  Only counts of binned p-values reach
    the driver: ``BINS`` rows a class at most."""
    p = F.greatest(F.col("s.p"), F.lit(1e-8))
    counts = (
        candidates.select(F.explode("others").alias("s"))
        .groupBy(F.col("s.length_class").alias("length_class"), F.least(F.floor(-20 * F.log(p)), F.lit(BINS - 1)).alias("bin"))
        .count()
        .collect()
    )
    limits = {}
    for length_class in {row["length_class"] for row in counts}:
        own = {row["bin"]: row["count"] for row in counts if row["length_class"] == length_class}
        total, seen, limits[length_class] = sum(own.values()), 0, 0.0
        for b in sorted(own, reverse=True):
            seen += own[b]
            if math.exp(-b / 20) <= rate * seen / total:
                limits[length_class] = math.exp(-b / 20)
    return limits


def find_secrets(candidates: DataFrame, limits: dict[int, float]) -> DataFrame:
    """``doc_id``, ``base`` and ``spans``: the sure spans, and those with the
    strings that pass as random, by start."""
    passes = lambda s: s["p"] > _limit(s, limits)
    return candidates.select(
        "doc_id", "base", F.array_sort(F.concat("base", _spans(F.filter("others", passes), "random", 3))).alias("spans")
    )


def _limit(span: Column, limits: dict[int, float]) -> Column:
    out = F.lit(0.0)
    for length_class, p in sorted(limits.items()):
        out = F.when(span["length_class"] == length_class, F.lit(p)).otherwise(out)
    return out
