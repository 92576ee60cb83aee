"""Boundary cases of the column functions."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardledger.functions import rules, text


def one(spark, expr, value, type_):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "address,zip_",
    [
        ("NY 10001-1234", "10001"),
        ("MA 02134", "02134"),
        ("NY 100011", None),
        ("NY10001", None),
        ("", None),
        (None, None),
        ("98765 Oak St, Albany, NY 12207", "98765"),
        ("1 Elm St, Troy, NY １２１８０", "１２１８０"),
        ("x_12345", None),
        ("Apt 12345b", None),
        ("(12345)", "12345"),
    ],
)
def test_zip_code(spark, address, zip_):
    assert one(spark, text.zip_code, address, "string") == zip_


@pytest.mark.parametrize(
    "a,b,close",
    [("10001", "19999", True), ("10001", "20001", False), ("1000", "10001", False), (None, "10001", False)],
)
def test_zip_close(spark, a, b, close):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(rules.zip_close(F.col("a"), F.col("b"))).first()[0] is close


@pytest.mark.parametrize(
    "txt,value",
    [("2210.4700000000003", D("2210.47")), ("nan", None), ("1,234.50", None), ("1e-12", D("0.00")),
     (" 12.345 ", D("12.35")), ("-0.005", D("-0.01")), ("48700.0", D("48700.00")), (None, None)],
)
def test_money_text(spark, txt, value):
    assert one(spark, text.money_text, txt, "string") == value


@pytest.mark.parametrize(
    "txt,value",
    [("12.30", D("12.30")), ("-5", D("-5")), ("+7.5", D("7.5")), ("nan", None), ("1,234.50", None),
     ("12.3.4", None), ("12.345", None), (" 3.10 ", D("3.10")), ("", None)],
)
def test_amount_text(spark, txt, value):
    assert one(spark, text.amount_text, txt, "string") == value


@pytest.mark.parametrize(
    "txt,value", [("0042", 42), (" 7 ", 7), ("card-7", None), ("-3", -3), ("99999999999999999999", None), ("", None)]
)
def test_integer_text(spark, txt, value):
    assert one(spark, text.integer_text, txt, "string") == value


def test_oversized_money_is_null(spark):
    assert one(spark, text.money_text, "99999999999999999.5", "string") is None


@pytest.mark.parametrize("value,blank", [("　 \t", True), (None, True), ("", True), ("a　", False)])
def test_is_blank(spark, value, blank):
    assert one(spark, text.is_blank, value, "string") is blank


@pytest.mark.parametrize(
    "value,known",
    [("2026-03-01T10:00:00.000Z", True), ("2026-03-01T10:00:00.000+01", False), ("2026-03-01 10:00:00", True)],
)
def test_event_time_zone(spark, value, known):
    assert (one(spark, text.event_time, value, "string") is not None) is known


@pytest.mark.parametrize("value", ["12\n", "12.5\n"])
def test_line_break_is_not_part_of_a_number(spark, value):
    stripped = one(spark, lambda c: c.rlike(text.AMOUNT_TEXT_PATTERN), value, "string")
    assert stripped is False
