"""Parsing of free text: ZIP codes, blanks, printed numbers and event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY_SQL

# A ZIP is the first run of exactly five Unicode decimal digits with no
# letter, digit or underscore directly before or after it: the word-boundary
# rule of Python's ``\b\d{5}\b`` written with explicit Unicode classes so the
# JVM regex engine applies it the same way.  Full-width digits are kept.
ZIP_PATTERN = r"(?<![\p{L}\p{N}_])\p{Nd}{5}(?![\p{L}\p{N}_])"

# Amount text accepted from the topic: optional sign, ASCII digits, and an
# optional point with one or two digits.
AMOUNT_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
# Integer id text: optional sign and ASCII digits, leading zeros allowed.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

# Event-time formats found in transaction timestamps, all in UTC.
EVENT_TIME_FORMATS = (
    ("yyyy-MM-dd HH:mm:ssXXX", "+00:00"),
    ("yyyy-MM-dd'T'HH:mm:ss.SSSX", ""),
    ("MM/dd/yyyy HH:mmXXX", "+00:00"),
)


def zip_code(text: Column) -> Column:
    """The first standalone five-digit run of ``text``, else null."""
    return F.regexp_substr(text, F.lit(ZIP_PATTERN))


def blank_to_null(text: Column) -> Column:
    """Turn exactly ``''`` into null; blanks-only text, ``'0'`` and nulls stay."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """True for null, ``''`` or Unicode white space only."""
    return text.isNull() | (F.regexp_replace(text, r"(?U)^\s+|\s+$", "") == "")


def integer_text(text: Column, type_: str = "bigint") -> Column:
    """Integer value of trimmed text made of an optional sign and ASCII
    digits; null for anything else or for values that do not fit."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast(type_))


def money_text(text: Column) -> Column:
    """Exact decimal value of a printed number (binary-float prints such as
    ``2210.4700000000003`` included), rounded to cents half away from zero.
    Null for null, for text that is not a finite number, and for amounts that
    do not fit."""
    return F.round(F.trim(text).try_cast("decimal(38,18)"), 2).try_cast(MONEY_SQL)


def printed_money(money: Column) -> Column:
    """Money with at least one and at most two decimals: ``35.0``, ``12.34``."""
    return F.regexp_replace(money.cast("decimal(20,2)").cast("string"), "0$", "")


def not_a_number(text: Column, parsed: Column) -> Column:
    """True when non-null text failed to parse."""
    return text.isNotNull() & parsed.isNull()


def amount_text(text: Column) -> Column:
    """Amount of a topic message: a signed decimal of at most two places,
    else null (``nan``, thousands separators and other forms)."""
    t = F.trim(text)
    return F.when(t.rlike(AMOUNT_TEXT_PATTERN), t.try_cast(MONEY_SQL))


def event_time(text: Column) -> Column:
    """UTC instant of a transaction timestamp, or null when its form is not
    one of ``EVENT_TIME_FORMATS``.  The zone is part of the parsed text, so
    the result does not depend on the session time zone.  ``Z`` is the only
    zone that the text itself may name."""
    has_offset = text.rlike(r"[+-][0-9:]+\z") & text.contains("T")
    parsed = [
        F.try_to_timestamp(F.concat(text, F.lit(suffix)), F.lit(fmt))
        for fmt, suffix in EVENT_TIME_FORMATS
    ]
    return F.when(~has_offset, F.coalesce(*parsed))


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, else null."""
    return F.try_to_date(F.trim(text), "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


# Card expiration as 'MM/yy' or 'M/yy'.
EXPIRATION_PATTERN = r"^([0-9]{1,2})/([0-9]{2})\z"


def expiration_last_day(text: Column) -> Column:
    """The last day a card is valid: the end of its 'MM/yy' (or 'M/yy')
    month in 20yy; null for other forms or months outside 1-12."""
    month = F.regexp_extract(text, EXPIRATION_PATTERN, 1)
    year = F.regexp_extract(text, EXPIRATION_PATTERN, 2)
    ok = text.rlike(EXPIRATION_PATTERN)
    m = month.cast("int")
    first = F.make_date(F.lit(2000) + year.cast("int"), m, F.lit(1))
    return F.when(ok & (m >= 1) & (m <= 12), F.last_day(first))
