"""Personal data: e-mail and IP addresses, card and phone numbers.

Strict rules find the base spans, which always count.  Looser patterns find
further candidates, such as phone numbers without a country code and written
out addresses.  Three labelers vote on every candidate: its form (usual grouping,
length and area code), a gazetteer (known domain endings, country codes, card
issuers and address ranges) and its context (cue words before it).  Expectation
maximisation estimates how reliable each labeler is, without labelled data,
and its posteriors train a naive Bayes classifier over votes and the shape of
the span, which decides on the loose candidates.

All counting runs on the candidates' vote patterns: a table whose size is
fixed by the number of kinds, votes and shapes, whatever the corpus.

Null and empty texts have no spans; repeated rows are scanned one by one; an empty
table gives an empty result.  The work grows with the length of a text, however
many spans it has.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text as T

KINDS = ["email", "ip", "card", "phone"]

# Each run of local characters is tried once, from its start or from the end
# of the last match, so that long runs without "@" take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT|@)[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]++)++"
LOOSE_PHONE = r"(?<![A-Za-z0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![A-Za-z0-9-])"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: The usual form of each kind, however its spans were found.
FORMAT = {
    "email": r"^[A-Za-z][A-Za-z0-9._%+-]*[^A-Za-z0-9._%+-].*[A-Za-z]{2,}$",
    "ip": r"^(?:0|[1-9][0-9]*)(?:\.(?:0|[1-9][0-9]*)){3}$",
    "card": r"^(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([\x20-]?)[0-9]{6}\2[0-9]{5})$",
    "phone": r"^(?:\+[0-9]{1,3}[\x20-]?)?(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{3,4}$",
}
#: What the gazetteer knows of each kind.
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])]\x20?)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu|ch|at|it|nl)$",
    "ip": r"^(?!0+\.|127\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1-6]|9[0-8])|\(?[2-9])",
}
#: Words that announce each kind.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write|reach|address)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|cell|contact|number)\b",
}
#: So many average spans of its kind a shape's own count is mixed with.
SHAPE_PRIOR = 10


def _luhn(digits: Column) -> Column:
    def add(acc: Column, c: Column) -> Column:
        d = c.cast("int") * (1 + acc["odd"])
        return F.struct((acc["sum"] + d - F.when(d > 9, 9).otherwise(0)).alias("sum"), (1 - acc["odd"]).alias("odd"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("odd"))
    chars = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    return F.aggregate(chars, start, add, lambda acc: acc["sum"] % 10 == 0)


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike("^" + r"\.".join([OCTET] * 4) + "$")
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _labelled(spans: Column, kind: str) -> Column:
    """Spans with the votes of the three labelers and a shape feature."""

    def label(s: Column) -> Column:
        return F.struct(
            s["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            s["match"].rlike(FORMAT[kind]).alias("format"),
            s["match"].rlike(GAZETTEER[kind]).alias("gazetteer"),
            s["before"].rlike(CONTEXT[kind]).alias("context"),
            F.least((s["end"] - s["start"]) / 5, F.lit(6)).cast("int").alias("shape"),
        )

    return F.transform(spans, label)


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (strict spans), ``loose`` (other candidates) and
    the whole input row as the struct ``source_row``."""
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("source_row"))
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "loose_email": LOOSE_EMAIL, "loose_phone": LOOSE_PHONE}
    for name, pattern in patterns.items():
        rows = rows.withColumn("m_" + name, T.matches(text, pattern)).withColumn(
            name, T.located(text, pattern, F.col("m_" + name))
        )

    def valid(kind: str) -> Column:
        return F.filter(kind, lambda s: _is_valid(kind, s["match"]))

    base = F.concat(*[_labelled(valid(kind), kind) for kind in KINDS])
    loose = F.concat(_labelled(F.col("loose_email"), "email"), _labelled(F.col("loose_phone"), "phone"))
    labelled = rows.withColumns({"base": F.array_sort(base), "loose": loose})
    return labelled.select("doc_id", "base", T.apart(F.col("loose"), F.col("base")).alias("loose"), "source_row")


VOTES = ["format", "gazetteer", "context"]


def train_classifier(candidates: DataFrame, rounds: int = 50) -> dict[tuple, float]:
    """Probability of being personal data for each (kind, votes, shape) among the
    candidates.

    Expectation maximisation fits, for each kind, the share of true spans and
    each labeler's rates of voting on true and false ones; a prior of a few
    pseudo-spans keeps rates defined on small corpora.
    """
    columns = ["kind", *VOTES, "shape"]
    patterns = (
        candidates.select(F.explode(F.concat("base", "loose")).alias("s")).groupBy(*[F.col("s." + c).alias(c) for c in columns]).count().collect()
    )
    model: dict[tuple, float] = {}
    for kind in {row["kind"] for row in patterns}:
        own = [(tuple(row[v] for v in VOTES), row["shape"], row["count"]) for row in patterns if row["kind"] == kind]
        share, hit, false_hit = 0.5, [0.9, 0.8, 0.5], [0.1, 0.3, 0.1]
        shapes: dict = {}

        def posterior(votes: tuple, shape: int | None = None) -> float:
            yes, no = share, 1 - share
            for v, h, f in zip(votes, hit, false_hit):
                yes, no = yes * (h if v else 1 - h), no * (f if v else 1 - f)
            a, b = shapes.get(shape, (1.0, 1.0))
            return yes * a / (yes * a + no * b)

        for _ in range(rounds):
            weighed = [(votes, n, posterior(votes)) for votes, _, n in own]
            true = sum(n * p for _, n, p in weighed)
            false = sum(n * (1 - p) for _, n, p in weighed)
            new_hit = [(sum(n * p for v, n, p in weighed if v[i]) + 10 * h) / (true + 10) for i, h in enumerate([0.9, 0.8, 0.5])]
            new_false = [(sum(n * (1 - p) for v, n, p in weighed if v[i]) + 10 * f) / (false + 10) for i, f in enumerate([0.1, 0.3, 0.1])]
            share, hit, false_hit = (true + 5) / (true + false + 10), new_hit, new_false
        by_shape: dict = defaultdict(lambda: [SHAPE_PRIOR * share, SHAPE_PRIOR * (1 - share)])
        for votes, shape, n in own:
            p = posterior(votes)
            by_shape[shape][0] += n * p
            by_shape[shape][1] += n * (1 - p)
        shapes = {shape: (t / share, f / (1 - share)) for shape, (t, f) in by_shape.items()}
        model |= {(kind, *votes, shape): posterior(votes, shape) for votes, shape, _ in own}
    return model


def find_personal_data(candidates: DataFrame, model: dict[tuple, float], least: float = 0.5) -> DataFrame:
    """Adds ``spans``: the base spans and the loose candidates to which the
    classifier gives a probability of at least ``least``, by start."""
    accepted = [(k, p) for k, p in model.items() if p >= least]

    def is_accepted(s: Column) -> Column:
        out = F.lit(False)
        for (kind, fmt, gazetteer, context, shape), _ in accepted:
            out = out | (
                (s["kind"] == kind) & (s["format"] == F.lit(fmt)) & (s["gazetteer"] == F.lit(gazetteer))
                & (s["context"] == F.lit(context)) & (s["shape"] == shape)
            )
        return out

    return candidates.withColumn("spans", F.array_sort(F.concat("base", F.filter("loose", is_accepted))))


def mask(found: DataFrame) -> DataFrame:
    """The input rows with every span replaced by its kind in angle brackets.
    Where spans overlap, the first one names the joint stretch."""
    tag = lambda s: F.concat(F.lit("<"), s["kind"], F.lit(">"))
    masked = T.replaced(F.col("source_row.text"), F.col("spans"), tag)
    names = found.schema["source_row"].dataType.names
    return found.select(*[masked.alias(c) if c == "text" else F.col("source_row").getField(c).alias(c) for c in names])
