"""Keyed updates: apply an export to a master table by id, updating only
matching rows and never inserting.

Files cannot be updated in place, so the result is a new snapshot: the
target left-joined to the updates, each listed column taking the update's
value where a key matched (a null in the update sets null).  Repeated
update keys are reduced to one row first so the join cannot multiply
target rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import integer_text


def dedupe_updates(updates: DataFrame, key: str, columns: list[str], order_col: str | None = None) -> DataFrame:
    """One update per key.  With ``order_col`` the row with the highest
    order wins (the last written); otherwise rows of a key must agree
    (exact repeats), and the largest value tuple is kept deterministically."""
    sort = [order_col] + columns if order_col else columns
    packed = F.struct(*[F.col(c) for c in sort])
    agg = updates.groupBy(key).agg(F.max(packed).alias("_u"))
    return agg.select(key, *[F.col("_u").getField(c).alias(c) for c in columns])


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    columns: list[str],
    order_col: str | None = None,
) -> DataFrame:
    """``target`` with ``columns`` replaced from ``updates`` on matching
    ``key``; unmatched updates are ignored, other rows and columns stay."""
    u = dedupe_updates(updates, key, columns, order_col).select(
        key, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in columns]
    )
    joined = target.join(u, key, "left")
    out = []
    for f in target.schema.fields:
        if f.name in columns:
            out.append(
                F.when(F.col("_matched").isNotNull(), F.col(f"_new_{f.name}").cast(f.dataType))
                .otherwise(F.col(f.name))
                .alias(f.name)
            )
        else:
            out.append(F.col(f.name))
    return joined.select(*out)


def match_counts(target: DataFrame, export: DataFrame, key: str) -> DataFrame:
    """``keys_matched, keys_ignored``: distinct ids of a text export with and
    without a target row.  Ids count by their integer, and those that are none by
    their trimmed text."""
    id_ = integer_text(F.col(key))
    ids = export.where(F.col(key).isNotNull()).select(id_.alias("id"), F.when(id_.isNull(), F.trim(key)).alias("text")).distinct()
    hits = ids.join(target.select(F.col(key).alias("id"), F.lit(True).alias("hit")), "id", "left")
    return hits.agg(F.count("hit").alias("keys_matched"), F.count(F.when(F.col("hit").isNull(), 1)).alias("keys_ignored"))


BAD_ID, UNKNOWN_ID, BAD_VALUE = "bad_id", "unknown_id", "bad_value"


def skipped_rows(target: DataFrame, export: DataFrame, key: str, bad_value: Column) -> DataFrame:
    """Distinct rows of a text export that are not applied to ``target``:
    ``export_id`` (its text unchanged) and the first ``reason``."""
    rows = export.distinct().select(F.col(key).alias("export_id"), integer_text(F.col(key)).alias("id"), bad_value.alias("bad"))
    known = target.select(F.col(key).alias("id"), F.lit(True).alias("known"))
    reason = F.when(F.col("id").isNull(), BAD_ID).when(F.col("known").isNull(), UNKNOWN_ID).when(F.col("bad"), BAD_VALUE)
    return rows.join(known, "id", "left").select("export_id", reason.alias("reason")).where("reason IS NOT NULL")


def value_changes(target: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every value that ``apply_updates`` changes, as text: ``id``,
    ``column_name``, ``old_value`` and ``new_value``."""
    new = dedupe_updates(updates, key, columns).select(key, F.struct(*columns).alias("_new"))
    text = lambda value, name: value.cast(target.schema[name].dataType).cast("string")
    values = [
        F.struct(F.lit(c).alias("column_name"), text(F.col(c), c).alias("old_value"), text(F.col("_new")[c], c).alias("new_value"))
        for c in columns
    ]
    changes = target.join(new, key).select(F.col(key).alias("id"), F.inline(F.array(*values)))
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def undo_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``target`` as it was before the logged ``changes`` (``value_changes``)."""
    names = [f.name for f in target.schema.fields if f.name != key]
    # A struct tells a null that was there from a column that did not change.
    old = [F.max(F.when(F.col("column_name") == c, F.struct("old_value"))).alias(f"_old_{c}") for c in names]
    joined = target.join(changes.groupBy(F.col("id").alias(key)).agg(*old), key, "left")
    restored = {
        c: F.when(F.col(f"_old_{c}").isNotNull(), F.col(f"_old_{c}.old_value").cast(target.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        for c in names
    }
    return joined.select(*[restored.get(c, F.col(c)) for c in target.columns])
