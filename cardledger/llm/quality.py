"""Quality rules: repetition counts and distance from a language's profile.

A document is compared with the profile of its language by the
Jensen-Shannon distance of two histograms: character classes and common
words.  Profiles are fixed, so the verdict on a document depends on nothing
but the document.  Very short documents have unstable histograms and are
judged by the counting rules alone.

Null or empty texts have no words and fail; a null or unlisted language has
no profile, so only the counting rules apply; repeated rows are judged one
by one, whole texts at any length.  An empty table gives an empty result.  The
input row travels as one struct, so its column names can't clash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text as T

#: The 50 most frequent words of each language, most frequent first.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from "
    "or an have not which but he they his you were we has had can their more if will one "
    "all been there would when who about so what its",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über "
    "einen so zum war haben nur oder aber vor zur",
    "fr": "de la le et les des en un une du que est pour dans par qui au sur pas plus "
    "il ce avec ne se sont son ou sa ses cette mais aux comme on tout nous leur été elle "
    "être deux même fait ont ces vous sans si y",
    "es": "de la que el en y a los se del las un por con no una su para es al "
    "lo como más o pero sus le ha me si sin sobre este ya entre cuando todo esta ser son "
    "dos también fue había era muy años hasta desde está",
}
#: Usual shares of the characters of running text: capitals A-Z, digits, symbols,
#: characters outside ASCII and white space; all others make up the rest.
CHAR_PROFILES = {
    "en": [0.03, 0.01, 0.001, 0.002, 0.17],
    "de": [0.055, 0.01, 0.001, 0.017, 0.14],
    "fr": [0.03, 0.01, 0.001, 0.03, 0.165],
    "es": [0.03, 0.01, 0.001, 0.025, 0.165],
}
#: So many of the common words are counted one by one, the others together.
SINGLE_WORDS = 10
WINDOW = 8


def word_profile() -> list[float]:
    """Usual shares of the common words among all words, by Zipf's law: each of
    the first ones, the others together, and all words that aren't common."""
    shares = [0.06 / rank**0.85 for rank in range(1, 51)]
    return [*shares[:SINGLE_WORDS], sum(shares[SINGLE_WORDS:]), 1 - sum(shares)]


def _by_language(value: Callable[[str], Column]) -> Column:
    """``value`` of the row's language; null for a language without profile."""
    found = F.lit(None)
    for code in COMMON_WORDS:
        found = F.when(F.col("lang") == code, value(code)).otherwise(found)
    return found


def _histograms(split: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols`` and the shares of
    character classes and of the language's common words."""
    text = F.col("text")
    every_word = sorted({w for listed in COMMON_WORDS.values() for w in listed.split()})
    outside_ascii = F.length(F.regexp_replace(text, r"[\x00-\x7F]+", ""))
    counted = (
        split.withColumn("common", F.filter(F.transform("words", F.lower), lambda w: w.isin(every_word)))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_upper", F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", "")))
        .withColumn("n_digits", F.regexp_count(text, F.lit("[0-9]")))
        .withColumn("n_others", F.when(F.octet_length(text) == F.length(text), 0).otherwise(outside_ascii))
    )
    classes = [F.col(c) for c in ("n_upper", "n_digits", "n_symbols", "n_others")]
    classes.append(F.length(text) - F.col("word_chars"))

    def of_language(code: str) -> Column:
        listed = COMMON_WORDS[code].split()
        single = [F.size(F.filter("common", lambda w: w == F.lit(x))) for x in listed[:SINGLE_WORDS]]
        return F.array(*single, F.size(F.filter("common", lambda w: w.isin(listed[SINGLE_WORDS:]))))

    return (
        counted.withColumn("word_counts", _by_language(of_language))
        .withColumn("char_shares", _shares(F.array(*classes), F.length(text)))
        .withColumn("word_shares", _shares(F.col("word_counts"), F.col("n_words")))
    )


def _shares(counts: Column, total: Column) -> Column:
    """``counts`` and what they leave of ``total``, as shares that add up to 1
    (all 0 where the total is)."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts.cast("array<long>"), F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def _repeats(df: DataFrame) -> DataFrame:
    """Adds ``n_dup_lines`` and ``n_repeat_words``: the words inside word
    windows that occur at least twice in the document."""
    words = F.col("words")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(T.NOT_SPACE))
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    )
    hashed = (
        df.withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("windows", F.when(F.size(words) >= WINDOW, windows))
    )
    # Only documents that repeat a window pay for the sort that finds where.
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    same = lambda w, i: F.coalesce(F.get(F.col("ranked"), i)["h"] == w["h"], F.lit(False))
    twice = F.filter("ranked", lambda w, i: same(w, i - 1) | same(w, i + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda w: w["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end")
        ),
        lambda acc: acc["n"],
    )
    return hashed.withColumn("ranked", F.when(repeats, ranked)).withColumn(
        "n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")
    )


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def document_features(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every row of ``docs``: ``doc_id``, ``lang``, the
    counts, ``char_shares``, ``word_shares`` and the whole input row as the struct
    ``source_row``."""
    rows = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("source_row"))
    return _repeats(_histograms(rows.withColumn("words", T.words(F.col("text"))))).select(
        "doc_id", "lang", *COUNTS, "char_shares", "word_shares", "source_row"
    )


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of equal length."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge(
    features: DataFrame,
    min_words: int = 80,
    max_char_distance: float = 0.25,
    max_word_distance: float = 0.32,
) -> DataFrame:
    """Adds ``char_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    ``base_failed`` marks fewer than 20 words, or over 30 % of the words in
    repeated windows.  Other documents of ``min_words`` or more words are
    dropped when either histogram is too far from the language's profile.
    """
    listed = lambda shares: F.array(*[F.lit(x) for x in shares])
    char_profile = _by_language(lambda code: listed([*CHAR_PROFILES[code], 1 - sum(CHAR_PROFILES[code])]))
    word_reference = F.when(F.col("lang").isin(*COMMON_WORDS), listed(word_profile()))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = (F.col("char_distance") > max_char_distance) | (F.col("word_distance") > max_word_distance)
    return (
        features.withColumn("char_distance", _distance(F.col("char_shares"), char_profile))
        .withColumn("word_distance", _distance(F.col("word_shares"), word_reference))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~((F.col("n_words") >= min_words) & F.coalesce(far, F.lit(False))))
    )
