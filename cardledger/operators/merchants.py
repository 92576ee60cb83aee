"""The merchants behind the free-text names of transactions.

A name is cleaned of the terminal reference that some readers append (``#`` and a
digit, with all that follows) and of surplus white space.  Names that are then equal
but for case are one merchant; accents and punctuation tell merchants apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_name(name: Column) -> Column:
    """The name without terminal reference and surplus white space; null if
    nothing is left."""
    own = F.regexp_replace(name, r"(?s)#[0-9].*", "")
    single = F.regexp_replace(own, r"(?U)[\s\x1c-\x1f]+", " ")
    return F.nullif(F.trim(single), F.lit(""))


def merchant_key(name: Column) -> Column:
    return F.lower(clean_name(name))


def merchants(transactions: DataFrame) -> DataFrame:
    """One row per merchant of ``transactions`` (``merchant_name``, ``card_id``):
    ``merchant_key``, ``name`` (the commonest cleaned spelling; of equals the first),
    ``spellings`` (distinct names as stored), ``rows`` and ``cards``.  Rows are
    counted per name and card first, so a busy merchant is no single task."""
    counts = transactions.groupBy("merchant_name", "card_id").agg(F.count("*").alias("n"))
    named = counts.select(merchant_key(F.col("merchant_name")).alias("merchant_key"), clean_name(F.col("merchant_name")).alias("name"), "*")
    named = named.where("merchant_key IS NOT NULL")
    usual = named.groupBy("merchant_key", "name").agg((-F.sum("n")).alias("order")).groupBy("merchant_key")
    totals = named.groupBy("merchant_key").agg(
        F.count_distinct("merchant_name").alias("spellings"), F.sum("n").alias("rows"), F.count_distinct("card_id").alias("cards")
    )
    names = usual.agg(F.min(F.struct("order", "name"))["name"].alias("name"))
    return totals.join(names, "merchant_key").select("merchant_key", "name", "spellings", "rows", "cards")
